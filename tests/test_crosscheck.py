"""Compare each named query's columns, types and rows with its independent reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stallbook.catalog import discover_queries
from stallbook.crosscheck import build_crosscheck_sql
from tests.support.compare import LARGE_DATA_SETTINGS, assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if build_crosscheck_sql(query)
]

# Queries that must return rows (e.g. one per manager) even when the input is empty.
NON_EMPTY_QUERIES = [
    "accept_complete_dump",
    "backfill_kpi_histories",
    "column_profile",
    "double_count_audit",
    "export_publication",
    "gmv_rollup_by_shop_type",
    "manager_portfolio",
    "orphan_key_audit",
    "pivot_manager_kpi",
    "publish_month",
    "replay_daily_order_count",
    "strict_publish_gate",
]

CASES = [
    *((name, "sample_dump") for name in QUERIES_WITH_SQL),
    *((name, "awkward_dump") for name in QUERIES_WITH_SQL),
    *((name, "empty_dump") for name in NON_EMPTY_QUERIES),
]


def check(spark, name, folder):
    assert_matches_sql(
        QUERIES[name](spark, folder), build_crosscheck_sql(QUERIES[name]), folder
    )


@pytest.fixture(scope="module")
def running(request, spark):
    """Submit the selected cases to a thread pool and yield their futures, keyed by (name, dump).

    Cases run concurrently because a single small query leaves most cores idle. Those using the
    edge-case dataset run with shuffle joins, many partitions and an extreme time zone offset.
    """
    stress_session = spark.newSession()
    for key, value in (
        LARGE_DATA_SETTINGS | {"spark.sql.session.timeZone": "Pacific/Kiritimati"}
    ).items():
        stress_session.conf.set(key, value)

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.function is test_query_matches_its_sql:
            name = item.callspec.params["name"]
            dump = item.callspec.params["dump"]
            session = stress_session if dump == "awkward_dump" else spark
            futures[name, dump] = pool.submit(
                check, session, name, request.getfixturevalue(dump)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, dump", CASES)
def test_query_matches_its_sql(running, name, dump):
    running[name, dump].result()
