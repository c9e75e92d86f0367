"""Helpers to build literal DataFrames and union DataFrames with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        field.name: [row[index] for row in rows]
        for index, field in enumerate(struct_type)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return create_literal_df(spark, schema, [])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column per key, defaulting to zero.

    This combines metrics from several sources in one partially aggregated shuffle, whereas outer
    joins would need one per source. Pass a key-only DataFrame to guarantee rows for those keys.
    """
    unioned_df = union_by_name(*dfs)
    sums = [
        coalesce(F.sum(c), lit(0)).alias(c) for c in unioned_df.columns if c not in keys
    ]
    return unioned_df.groupBy(*keys).agg(*sums)
