"""Tests that results are unchanged when all shuffle output and cached blocks are lost mid-job."""

from pyspark.sql.functions import lit

from stallbook.operators.ranking import with_row_number, with_running_totals
from stallbook.session import session_settings
from stallbook.sources.csv_files import CsvFiles, select_valid_rows
from stallbook.sources.text_files import TextFormat
from tests.support.compare import LARGE_DATA_SETTINGS, to_multiset, collect_tuples


def simulate_executor_loss(spark):
    """Simulate executor loss by dropping all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


def test_sampled_range_partitions_are_stable_after_executor_loss(spark):
    df = spark.range(5000).withColumn("group", lit("all")).repartition(7)
    with session_settings(spark, LARGE_DATA_SETTINGS):
        numbered_df = with_row_number(df, ["id"], "place")
        running_totals_df = with_running_totals(
            df, ["group"], ["id"], {"place": lit(1)}
        )
        simulate_executor_loss(spark)
        expected = [(n, n + 1) for n in range(5000)]
        assert collect_tuples(numbered_df.select("id", "place")) == expected
        assert to_multiset(running_totals_df.select("id", "place")) == to_multiset(
            expected
        )


def test_csv_line_numbers_are_stable_after_executor_loss_and_split_size_change(
    spark, tmp_path
):
    rows = [(str(n), f"first\nsecond\n{n}") for n in range(100)]
    (tmp_path / "one.csv").write_text(
        "a,b\n" + "".join(f'{a},"{b}"\n' for a, b in rows)
    )
    lines_df = TextFormat().read_lines(spark.read, str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        files = CsvFiles(lines_df, TextFormat())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "170"}):
        simulate_executor_loss(spark)
        parsed_df = select_valid_rows(files.parse(["a", "b"]))
        simulate_executor_loss(spark)
        assert to_multiset(parsed_df) == to_multiset(rows)
