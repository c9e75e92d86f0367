"""End-to-end daily job, from raw extracts to the published monthly report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stallbook.config import ReportConfig
from stallbook.jobs.outputs import OutputTables
from stallbook.jobs.publish import publish_month
from stallbook.plans.marketplace import Marketplace
from stallbook.sources.ingest import LandingZone
from stallbook.sources.tables import MANAGER_LOOKUP, REPORT_EXTRACTS, Extract
from stallbook.storage.files import child_path


def landing_folder(target: str) -> str:
    """Return the landing zone path for ingested extracts and their rejected records."""
    return child_path(target, "landing")


def run_daily(
    spark: SparkSession,
    source: str,
    target: str,
    config: ReportConfig,
    *,
    lookup: DataFrame | str | None = None,
    also_land: Sequence[str] = (),
    line_ending: str | None = None,
) -> DataFrame:
    """Ingest the report's extracts from ``source``, publish the monthly report and read it back.

    Rejected records are written to the landing zone, and duplicate shops and unparseable values to
    the ``faults`` table. In strict mode, any of these fails the run before publishing. An extract
    missing from ``source`` falls back to its previously ingested copy, or raises if there is none.

    Args:
        lookup: The manager lookup, as a DataFrame or the path to an ISO-8859-1 CSV file.
            Defaults to the lookup file in ``source``.
        also_land: Additional extracts to ingest for other consumers.
        line_ending: The files' line ending, if other than LF or CRLF.

    Returns:
        The stored report, with the manager's KPI and the order count on each row.
    """
    landing_zone = LandingZone(
        spark, landing_folder(target), line_ending, config.strict
    )
    extracts = {name: Extract(name) for name in also_land} | {
        e.name: e for e in REPORT_EXTRACTS
    }
    landing_zone.land_all(extracts.values(), source)
    if not isinstance(lookup, DataFrame):
        lookup = landing_zone.read_extract(
            MANAGER_LOOKUP, lookup or child_path(source, MANAGER_LOOKUP.name)
        )
    tables = {e.table: e.project(landing_zone.table(e.name)) for e in REPORT_EXTRACTS}
    publish_month(Marketplace.of(spark, config, managers=lookup, **tables), target)
    return OutputTables(spark, target).report_with_kpis(config.month)
