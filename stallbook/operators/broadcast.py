"""Broadcast join hints based on measured DataFrame size.

Adaptive query execution also detects a small join side, but only after shuffling the other side.
When that side is a table's full history, measuring the size up front is far cheaper.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json, zeroifnull

from stallbook.storage.scratch import checkpoint

_ROW_OVERHEAD_BYTES = 64


def checkpoint_and_measure(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and collect ``metrics`` plus ``bytes``, a deliberately high size estimate."""
    row_bytes = octet_length(to_json(struct(*df.columns))) + _ROW_OVERHEAD_BYTES
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, zeroifnull(F.sum(row_bytes)).alias("bytes"), *metrics)
    )
    return checkpointed_df, observation.get


def broadcast_if_small(df: DataFrame, size_in_bytes: float) -> DataFrame:
    """Add a broadcast hint if the size is within the session's auto-broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return broadcast(df) if size_in_bytes <= threshold else df
