"""Named queries that run the audits on a directory of tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stallbook.audits import changes, coverage, extracts, links, profile, quarantine
from stallbook.config import DEFAULT_CONFIG, ReportConfig
from stallbook.periods import date_in_month
from stallbook.plans.faults import DUPLICATE_SHOP_CHECK, enforce_checks
from stallbook.plans.marketplace import Marketplace, read_prior_and_current_dumps
from stallbook.plans.shops import summarize_duplicated_shops
from stallbook.sources.tables import read_table
from stallbook.storage.scratch import create_scratch_folder


def extract_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing columns, extra columns and malformed record counts per extract and header."""
    return extracts.extract_header_audit(read_table(spark, data_dir, "extract_records"))


def validate_one_to_many(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return duplicate shop IDs among the managed shops. In strict mode, raise if any exist."""
    market = Marketplace.read(spark, data_dir, config)
    enforce_checks(market, [DUPLICATE_SHOP_CHECK])
    return summarize_duplicated_shops(market.assignments)


def quarantine_unreadable_values(
    spark: SparkSession,
    data_dir: str,
    config: ReportConfig = DEFAULT_CONFIG,
    side_outputs: str | None = None,
) -> DataFrame:
    """Return every unparseable date and amount, and whether it would fail a strict run.

    The full input rows are written under ``side_outputs``, which defaults to a scratch directory.
    """
    market = Marketplace.read(spark, data_dir, config)
    target = side_outputs or create_scratch_folder(spark, "quarantine")
    return quarantine.quarantine_unreadable_values(market, target).drop(
        "check_name", "record"
    )


def column_profile(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Profile every input column for nulls, cardinality, value length and skew."""
    return profile.column_profile(Marketplace.read(spark, data_dir, config))


def status_coverage(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize which status values the report includes and excludes."""
    return profile.status_coverage(Marketplace.read(spark, data_dir, config))


def orphan_key_audit(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count rows with null, orphaned or ambiguous values for each foreign key."""
    return links.orphan_key_audit(Marketplace.read(spark, data_dir, config))


def shared_sku_audit(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return SKUs shared by multiple listed products."""
    return links.shared_sku_audit(Marketplace.read(spark, data_dir, config))


def recent_listing_lines(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the order lines in the recent-listing KPI, with the match counts that weight them."""
    return links.recent_listing_lines(Marketplace.read(spark, data_dir, config))


def double_count_audit(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Break down the recent-listing KPI into sales counted once and overcounting."""
    return links.double_count_audit(Marketplace.read(spark, data_dir, config))


def order_dump_diff(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return order lines inserted, deleted or updated since the prior dump."""
    return changes.order_dump_diff(
        *read_prior_and_current_dumps(spark, data_dir, config)
    )


def month_restatement(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the change in each month's orders and GMV since the prior dump."""
    return changes.month_restatement(
        *read_prior_and_current_dumps(spark, data_dir, config)
    )


def shop_portfolio_moves(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return shops that entered the report, left it or changed manager since the prior dump."""
    return changes.shop_portfolio_moves(
        *read_prior_and_current_dumps(spark, data_dir, config)
    )


def scorecard_restatement(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return managed shops whose metrics for the last closed month changed since the prior dump."""
    closed_config = replace(
        config, run_date=date_in_month(config.previous_month, config.cutoff_day)
    )
    return changes.scorecard_restatement(
        *read_prior_and_current_dumps(spark, data_dir, closed_config)
    )


def gmv_reconciliation(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile the report's GMV with the marketplace's total GMV for the month."""
    return coverage.gmv_reconciliation(Marketplace.read(spark, data_dir, config))


def manager_lookup_audit(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find misspelled names and duplicate IDs in the manager lookup, and the shops they exclude."""
    return coverage.manager_lookup_audit(Marketplace.read(spark, data_dir, config))
