"""Tests for table overwrite semantics, idempotent writes and failure recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from stallbook.operators.frames import create_literal_df
from stallbook.storage.append_table import AppendTable
from stallbook.storage.month_table import MonthPartitionedTable
from stallbook.storage.scratch import create_scratch_folder, get_checkpoint_folder
from stallbook.storage.versioned import TotalsTable, UpsertTable
from tests.support.compare import to_multiset

MONTHLY_SCHEMA = "month string, note string"
KEYED_SCHEMA = "key string, value bigint"


@pytest.fixture
def months(spark, target):
    table = MonthPartitionedTable(spark, target, MONTHLY_SCHEMA, cells_per_row=3)
    table.replace_all(
        create_literal_df(
            spark, MONTHLY_SCHEMA, [("2017-12", "old"), ("2018-01", "old")]
        )
    )
    return table


def test_replace_month_preserves_other_partitions(spark, months):
    write_stats = months.replace_month(
        create_literal_df(spark, "note string", [("",), (None,)]), "2018-01"
    )
    assert write_stats == (2, 6)
    assert to_multiset(months.read()) == to_multiset(
        [("2017-12", "old"), ("2018-01", ""), ("2018-01", None)]
    )
    assert all("2017-12" in file for file in months.read("2017-12").inputFiles())


def test_replace_months_clears_requested_partition_with_no_new_rows(spark, months):
    replacement_df = create_literal_df(
        spark, MONTHLY_SCHEMA, [("2017-12", "not asked for"), ("2018-02", "new")]
    )
    assert months.replace_months(replacement_df, ["2018-01", "2018-02"]).rows == 1
    assert to_multiset(months.read()) == to_multiset(
        [("2017-12", "old"), ("2018-02", "new")]
    )


def test_failed_write_preserves_existing_partition(spark, months):
    failing_df = spark.range(1).select(
        raise_error("stopped").cast("string").alias("note")
    )
    with pytest.raises(Exception, match="stopped"):
        months.replace_month(failing_df, "2018-01")
    assert to_multiset(months.read()) == to_multiset(
        [("2017-12", "old"), ("2018-01", "old")]
    )


def test_replace_all_drops_partitions_missing_from_input(spark, months):
    months.replace_all(create_literal_df(spark, MONTHLY_SCHEMA, [("2018-01", "new")]))
    assert to_multiset(months.read()) == to_multiset([("2018-01", "new")])


def test_append_is_idempotent_per_batch_id(spark, target):
    table = AppendTable(spark, target, MONTHLY_SCHEMA)
    rows = [("2018-01", "a"), ("2018-02", "b")]
    for batch_id in (0, 1, 1):
        table.append(create_literal_df(spark, MONTHLY_SCHEMA, rows), batch_id)
    assert to_multiset(table.read()) == to_multiset(rows * 2)


@pytest.mark.parametrize("table_type, shared", [(UpsertTable, 4), (TotalsTable, 10)])
def test_updates_are_idempotent_and_compacted(spark, target, table_type, shared):
    table = table_type(spark, target, KEYED_SCHEMA, ["key"], compact_every=3)
    for version in (0, 1, 1, 2, 3, 3, 4):
        table.update(
            create_literal_df(
                spark, KEYED_SCHEMA, [(None, version), (f"k{version}", 1)]
            ),
            version,
        )
    assert to_multiset(table.read()) == to_multiset(
        [(None, shared), *((f"k{n}", 1) for n in range(5))]
    )
    assert to_multiset(table.read(before=1)) == to_multiset([(None, 0), ("k0", 1)])
    assert len(table.superseded()) == 3
    assert not any(
        stale_path in file
        for stale_path in table.superseded()
        for file in table.read().inputFiles()
    )


def test_version_without_success_marker_is_ignored(spark, target):
    table = UpsertTable(spark, target, KEYED_SCHEMA, ["key"])
    for version in (0, 1):
        table.update(create_literal_df(spark, KEYED_SCHEMA, [("k", version)]), version)
    max(Path(target).glob("*/_SUCCESS")).unlink()
    assert (to_multiset(table.read()), table.next_version()) == (
        to_multiset([("k", 0)]),
        1,
    )


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    folders = {create_scratch_folder(spark, "test") for _ in range(2)}
    assert len(folders) == 2
    assert all(folder.startswith(get_checkpoint_folder(spark)) for folder in folders)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
