"""Many-to-one joins that tolerate heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc_nulls_first,
    last,
    struct,
)

from stallbook.functions.logic import false_if_null
from stallbook.operators.frames import union_by_name
from stallbook.operators.keys import hot_keys, where_filled


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    No join strategy is forced: Spark broadcasts the lookup if it is small, and otherwise splits
    skewed partitions across tasks. Skew join handling requires both sides to come directly from a
    shuffle, which is not true of a lookup just aggregated on the join keys. Null-safe equality
    forces that shuffle, because Spark then partitions on expressions derived from the keys. It is
    therefore used even when nulls must not match; null keys are then dropped from the lookup.
    """
    if not match_nulls:
        lookup = where_filled(lookup, *keys)
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_asof(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    date_col: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Left as-of join each row to the latest event for its key on or before its date.

    With ``forward``, use the earliest event on or after the date. ``events`` must have at most one
    row per key and date.

    Rows are shuffled once and sorted together with their key's events. That would send a hot key
    to a single task, so hot keys are detected eagerly at call time. For those, only the distinct
    dates are sorted, which the calendar bounds, and the matches are joined back to the rows.
    """
    hot_key_values = hot_keys(rows, key)
    is_hot = false_if_null(col(key).isin(hot_key_values))
    # Keep null dates too, as Spark does not split a hot key whose lookup side is empty.
    hot_key_dates = rows.filter(is_hot).select(key, date_col).distinct()
    hot_key_matches = _with_nearest_event(
        hot_key_dates, events.filter(is_hot), key, date_col, forward
    )
    # Null keys never match an event, but a large number of them would also cause skew.
    is_skewed = (is_hot | col(key).isNull()) if None in hot_key_values else is_hot
    return union_by_name(
        _with_nearest_event(
            rows.filter(~is_skewed), events.filter(~is_hot), key, date_col, forward
        ),
        join_lookup(
            rows.filter(is_skewed), hot_key_matches, [key, date_col], match_nulls=True
        ),
    )


def _with_nearest_event(
    rows: DataFrame, events: DataFrame, key: str, date_col: str, forward: bool
) -> DataFrame:
    """Sort each key's rows and events by date and fill each event into the rows sorted after it.

    An event sorts before rows with the same date. Rows with a null date sort before all events.
    """
    payload = struct(
        *(column for column in events.columns if column not in (key, date_col))
    )
    timeline = union_by_name(
        rows,
        where_filled(events, key, date_col).select(
            key, date_col, payload.alias("_event")
        ),
    )
    date_order = desc_nulls_first(date_col) if forward else asc_nulls_first(date_col)
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date_order, asc_nulls_last("_event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_nearest", last("_event", ignorenulls=True).over(fill_window)
        )
        .filter(col("_event").isNull())
        .select(*rows.columns, "_nearest.*")
    )
