"""Helpers for comparing query results and inspecting Spark execution plans."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stallbook.crosscheck import prepend_ctes

# Simulate large inputs on small tables by disabling automatic broadcasts and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, rounding doubles to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def run_reference_sql(folder: str, cte_names: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB with the named cross-check CTEs prepended and return its rows."""
    return (
        connect_duckdb(folder)
        .sql(prepend_ctes(f"-- Uses: {cte_names}\n{sql}"))
        .fetchall()
    )


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> None:
    expected = connect_duckdb(folder).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, types, strict=True))
    assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
