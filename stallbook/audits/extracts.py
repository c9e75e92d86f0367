"""Schema drift audit for the raw extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    lit,
    map_from_arrays,
    size,
    sort_array,
    split,
    when,
)

from stallbook.functions.csv_text import count_fields, is_blank
from stallbook.operators.keys import where_filled
from stallbook.sources.tables import REPORT_EXTRACTS


def extract_header_audit(records: DataFrame) -> DataFrame:
    """Return missing columns, extra columns and malformed record counts per extract and header.

    Only the report's extracts are audited. ``records`` must have the columns ``extract_name``,
    ``header_line`` and ``record_text``.
    """
    extract_names = [extract.name for extract in REPORT_EXTRACTS]
    required_columns = map_from_arrays(
        lit(extract_names), lit([list(extract.columns) for extract in REPORT_EXTRACTS])
    )[col("extract_name")]
    header_columns = split("header_line", ",")
    record = col("record_text")
    field_count = col("width")

    def format_difference(left: Column, right: Column) -> Column:
        return array_join(sort_array(array_except(left, right)), "|")

    def count_records_where(condition: Column) -> Column:
        return F.sum(when(~col("is_blank") & condition, col("count")).otherwise(0))

    record_counts = (
        where_filled(records, "header_line")
        .filter(col("extract_name").isin(*extract_names))
        .groupBy(
            "extract_name",
            "header_line",
            is_blank(record).alias("is_blank"),
            count_fields(record).alias("width"),
        )
        .count()
    )
    return record_counts.groupBy("extract_name", "header_line").agg(
        format_difference(required_columns, header_columns).alias("missing_columns"),
        format_difference(header_columns, required_columns).alias("extra_columns"),
        count_records_where(lit(True)).alias("record_count"),
        count_records_where(field_count.isNull()).alias("broken_records"),
        count_records_where(field_count < size(header_columns)).alias("short_records"),
        count_records_where(field_count > size(header_columns)).alias("long_records"),
    )
