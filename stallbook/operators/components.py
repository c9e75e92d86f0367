"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020. Each
iteration merges every node into whichever of itself and its neighbours has the lowest hash. The
number of nodes with an edge is expected to drop by at least a quarter each time, so the iteration
count is logarithmic in component size and does not depend on the component's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from stallbook.operators.joins import join_lookup
from stallbook.storage.scratch import materialize_to_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of a graph given as an edge list ``(a, b)``.

    Returns ``(node, component)`` for each node connected to another. The component label is one of
    its node ids. No iteration collects a node's neighbours or a component's nodes into a list.
    """
    edges = _deduplicate_edges(edges)
    merges = []
    while not edges.isEmpty():
        merges.append(materialize_to_scratch(_choose_merges(edges, seed=len(merges))))
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])
        )
    labels = merges.pop() if merges else edges.toDF("node", "component")
    for merge in reversed(merges):
        labels = _relabel(merge, "component", labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize_to_scratch(non_loop_edges.select(*endpoints).distinct())


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        struct(xxhash64(lit(seed), c), col(c).alias("id")) for c in ("a", "b")
    )
    candidates = edges.select(
        least(*hashed_endpoints).alias("lower"), explode(array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("lower")["id"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled_df = join_lookup(df, labels.toDF(column, "_label"), [column])
    return labelled_df.withColumn(column, coalesce("_label", column)).drop("_label")
