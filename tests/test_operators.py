"""Tests comparing distributed operators, run over many partitions, with brute-force results."""

import random
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, desc, lit

from stallbook.operators import broadcast, keys
from stallbook.operators.components import connected_components
from stallbook.operators.frames import create_literal_df
from stallbook.operators.joins import join_asof, join_lookup
from stallbook.operators.keys import hot_keys, keep_first_per_key
from stallbook.operators.ranking import with_row_number, with_running_totals
from stallbook.session import session_settings
from tests.support.compare import (
    LARGE_DATA_SETTINGS,
    to_multiset,
    get_executed_plan,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def as_if_huge(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.mark.parametrize("match_nulls, found", [(False, None), (True, 2)])
def test_lookup_join_matches_null_keys_only_when_enabled(spark, match_nulls, found):
    df = create_literal_df(spark, "key string", [("a",), (None,), ("",)])
    lookup_df = create_literal_df(spark, "key string, value int", [("a", 1), (None, 2)])
    joined_df = join_lookup(df, lookup_df, ["key"], match_nulls=match_nulls)
    assert to_multiset(joined_df) == to_multiset([("a", 1), (None, found), ("", None)])


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_event(spark, forward):
    rng = random.Random(1)
    days = [None, *(date(2018, 1, 1) + timedelta(days=n) for n in range(20))]
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice(days)) for _ in range(200)]
    events = {(rng.choice(["a", "b", None]), rng.choice(days)): n for n in range(18)}
    events["a", days[10]] = None

    def find_nearest_value(key, day):
        event_days = [d for k, d in events if key and day and d and k == key]
        candidate_days = sorted(
            d for d in event_days if (d >= day if forward else d <= day)
        )
        return (
            events[key, candidate_days[0 if forward else -1]]
            if candidate_days
            else None
        )

    joined_df = join_asof(
        create_literal_df(spark, "key string, day date", rows),
        create_literal_df(
            spark, "key string, day date, n int", [(*k, n) for k, n in events.items()]
        ),
        "key",
        "day",
        forward=forward,
    )
    assert to_multiset(joined_df) == to_multiset(
        (*row, find_nearest_value(*row)) for row in rows
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("hot", [[], ["a"], [None], ["a", "no events", None]])
def test_asof_join_result_is_independent_of_hot_keys(spark, monkeypatch, hot, forward):
    monkeypatch.setattr(keys, "FEW_ROWS", 20)
    days = [None, *(date(2018, 1, n) for n in range(1, 8))]
    values_by_day = {None: 0, days[2]: 2, days[4]: None, days[6]: 6}
    matched_values = [2, 2, None, None, 6, 6]
    expected_values = (
        [None, *matched_values, None] if forward else [None, None, *matched_values]
    )
    expected = [
        (key, day, value if key in ("a", "") else None)
        for key in ("a", "", "no events", None)
        for day, value in zip(days, expected_values, strict=True)
        for _ in range(5 if key in hot else 2)
    ]
    df = create_literal_df(spark, "key string, day date", [row[:2] for row in expected])
    events = [
        (key, *event)
        for key in ("a", "", "no rows", None)
        for event in values_by_day.items()
    ]
    events = create_literal_df(spark, "key string, day date, n int", events)
    assert set(hot_keys(df, "key")) == set(hot)
    assert to_multiset(
        join_asof(df, events, "key", "day", forward=forward)
    ) == to_multiset(expected)


def test_asof_join_handles_empty_inputs(spark):
    row = ("a", date(2018, 1, 1))
    df = create_literal_df(spark, "key string, day date", [row])
    events_df = df.withColumn("n", lit(1))
    assert to_multiset(join_asof(df, events_df.limit(0), "key", "day")) == to_multiset(
        [(*row, None)]
    )
    assert not to_multiset(join_asof(df.limit(0), events_df, "key", "day"))


def test_hot_keys_depend_on_partition_size_and_are_capped(spark, monkeypatch):
    monkeypatch.setattr(keys, "FEW_ROWS", 5)
    key_counts = Counter({"a": 600, None: 300, "b": 85, "c": 10, "d": 5})
    df = create_literal_df(spark, "key string", zip(key_counts.elements()))
    for num_partitions, expected_keys in (
        ("1", ["a", None]),
        ("50", ["a", None, "b", "c"]),
    ):
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            assert hot_keys(df, "key") == expected_keys
    assert hot_keys(df.filter("key = 'b'"), "key") == ["b"]
    monkeypatch.setattr(keys, "MAX_HOT_KEYS", 1)
    assert hot_keys(df, "key") == ["a"]


def test_keep_first_per_key_returns_entire_row_and_sorts_nulls_last(spark):
    rows = [("a", None, "x"), ("a", 2, "y"), ("a", 1, None), (None, None, "z")]
    df = create_literal_df(
        spark, "key string, rank int, note string", rows
    ).repartition(3)
    assert to_multiset(keep_first_per_key(df, ["key"], ["rank"])) == to_multiset(
        rows[2:]
    )


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_rows_are_numbered_and_returned_in_order(spark, size):
    numbered_df = with_row_number(spark.range(size).repartition(5), [desc("id")], "n")
    assert collect_tuples(numbered_df) == [(n + 1, size - 1 - n) for n in range(size)]


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(2)
    groups = ["hot"] * 6 + ["cold", None]
    values = [None, -3, 1, 8]
    rows = [(rng.choice(groups), step, rng.choice(values)) for step in range(600)]
    totals, cumulative_rows = Counter(), []
    for group, step, value in rows:
        totals[group] += value or 0
        cumulative_rows.append((group, step, value, totals[group]))
    df = create_literal_df(spark, "group string, step int, value int", rows)
    result_df = with_running_totals(df, ["group"], ["step"], {"sum": col("value")})
    assert to_multiset(result_df) == to_multiset(
        (*row, totals[row[0]]) for row in cumulative_rows
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(200)]
    star = [("hub", f"s{n}") for n in range(50)]
    cycle = [("x", "y"), ("y", "z"), ("z", "x"), ("y", "x")]
    edges_df = create_literal_df(
        spark, "a string, b string", [*chain, *star, *cycle, ("alone", "alone")]
    )
    nodes_by_component = {}
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [
        sorted({node for edge in subgraph for node in edge})
        for subgraph in (chain, star, cycle)
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


def test_size_estimates_do_not_compound_across_iterations_on_long_chain(spark):
    chain_df = spark.range(1500).select(
        col("id").alias("a"), (col("id") + 1).alias("b")
    )
    components_df = connected_components(chain_df)
    plan_stats = (
        components_df._jdf.queryExecution().optimizedPlan().stats().simpleString()
    )
    assert not re.search(r"E\+[0-9]{3}", plan_stats)
    assert [
        row["count"] for row in components_df.groupBy("component").count().collect()
    ] == [1501]


@pytest.mark.parametrize("limit, is_broadcast", [(100_000, True), (1_000, False)])
def test_table_is_broadcast_only_within_session_threshold(spark, limit, is_broadcast):
    lookup_df, metrics = broadcast.checkpoint_and_measure(spark.range(100))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(limit)}):
        lookup_df = broadcast.broadcast_if_small(lookup_df, metrics["bytes"])
    assert (
        "BroadcastHashJoin"
        in get_executed_plan(spark.range(1000).join(lookup_df, "id"))
    ) == is_broadcast
