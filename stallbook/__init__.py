"""Seller analytics for online marketplaces, built on PySpark."""

from stallbook.config import ReportConfig
from stallbook.plans.marketplace import Marketplace
from stallbook.session import build_session

__all__ = ["Marketplace", "ReportConfig", "build_session"]
