"""Test the CLI commands on the example data."""

from pathlib import Path

import pytest

from stallbook.analytics.estimates import monthly_sketch_table
from stallbook.cli import EXIT_DATA_QUALITY_ERROR, main
from stallbook.jobs.net_lines import net_lines_table
from stallbook.jobs.outputs import OutputTables
from stallbook.jobs.product_merge import ProductTable
from tests.support.awkward import write_tables
from tests.support.compare import collect_tuples
from tests.support.example import (
    FILES,
    EXPECTED_REPORT_CSV,
    ROWS,
    create_example_marketplace,
    write_example_files,
)

JANUARY_ARGS = ["--managers", "Ada", "Zoé", "Ben", "--run-date", "2018-01-15"]


def test_daily_run_then_export(spark, tmp_path, target):
    source = write_example_files(tmp_path / "source")
    export_dir = tmp_path / "csv"
    assert main(["daily", source, target, *JANUARY_ARGS]) == 0
    assert (
        main(["export", target, "2018-01", str(export_dir), "--managers", "Zoé", "Ada"])
        == 0
    )
    assert (
        main(["export", target, "2018-02", str(export_dir), "--managers", "Ada"])
        == EXIT_DATA_QUALITY_ERROR
    )

    def read_export(name):
        return [
            file.read_text("utf-8") for file in sorted(export_dir.glob(f"{name}/*.csv"))
        ]

    assert (
        "".join(text.split("\n", 1)[1] for text in read_export("shop_report"))
        == EXPECTED_REPORT_CSV
    )
    assert read_export("recent_listing_sales") == [
        "report_month,Zoé,Ada\n2018-01,5,2\n"
    ]
    assert read_export("monthly_order_count") == [
        "report_month,order_count\n2018-01,4\n"
    ]


def test_publishes_accepted_dump_and_rejects_stale_dump(spark, tmp_path, capsys):
    tables_dir = write_tables(tmp_path / "tables", **ROWS)
    store_dir = str(tmp_path / "store")
    assert (
        main(["accept", tables_dir, store_dir, "--run-date", "2018-03-01"])
        == EXIT_DATA_QUALITY_ERROR
    )
    assert main(["accept", tables_dir, store_dir, "--run-date", "2018-01-15"]) == 0
    accepted_dir = capsys.readouterr().out.strip()
    assert (
        main(
            ["publish", accepted_dir, str(tmp_path / "target"), *JANUARY_ARGS, "--gate"]
        )
        == 0
    )


def test_failed_validation_returns_data_quality_exit_code(spark, tmp_path, target):
    tables_dir = write_tables(tmp_path / "tables", **ROWS)
    for flag in ("--gate", "--strict"):
        december_args = [*JANUARY_ARGS, "--run-date", "2018-01-04", flag]
        assert (
            main(["publish", tables_dir, target, *december_args])
            == EXIT_DATA_QUALITY_ERROR
        )
    assert not Path(target).exists()


def test_table_jobs_share_a_target(spark, tmp_path, target):
    tables_dir = write_tables(tmp_path / "tables", **ROWS)
    assert (
        main(["backfill", tables_dir, target, "2017-12", "2018-01", *JANUARY_ARGS]) == 0
    )
    assert main(["net-lines", tables_dir, target, *JANUARY_ARGS]) == 0
    assert main(["merge-products", tables_dir, target]) == 0
    assert OutputTables(spark, target).scorecards.read().count() == 10
    assert net_lines_table(spark, target).read().count() == 8
    assert ProductTable(spark, target).read().count() == 11


def test_named_query_to_parquet(spark, tmp_path, target):
    tables_dir = write_tables(tmp_path / "tables", **ROWS)
    assert (
        main(
            [
                "query",
                "pivot_manager_kpi",
                tables_dir,
                *JANUARY_ARGS,
                "--output",
                target,
            ]
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(target)) == [("2018-01", "2", "5", "0")]


def test_query_writes_side_outputs_to_given_path(spark, tmp_path, target):
    tables_dir = write_tables(tmp_path / "tables", **ROWS)
    assert (
        main(
            [
                "query",
                "shop_scorecard",
                tables_dir,
                *JANUARY_ARGS,
                "--side-outputs",
                target,
            ]
        )
        == 0
    )
    assert collect_tuples(
        OutputTables(spark, target).faults.read().select("raw_value")
    ) == [("oops",)]
    for name in ("quarantine_unreadable_values", "approx_monthly_distincts"):
        assert (
            main(["query", name, tables_dir, *JANUARY_ARGS, "--side-outputs", target])
            == 0
        )
    assert spark.read.parquet(f"{target}/quarantine").count() == 1
    assert monthly_sketch_table(spark, target).read().count() == 3
    with pytest.raises(SystemExit, match="no side outputs"):
        main(
            [
                "query",
                "shop_report",
                tables_dir,
                *JANUARY_ARGS,
                "--side-outputs",
                target,
            ]
        )


def test_batch_and_streaming_ingestion(spark, tmp_path, target):
    input_dir = tmp_path / "source" / "order.csv"
    input_dir.mkdir(parents=True)
    (input_dir / "monday.csv").write_text(FILES["order.csv"])
    assert main(["ingest", str(input_dir.parent), f"{target}/batch"]) == 0
    assert main(["land-orders", str(input_dir), f"{target}/stream"]) == 0
    for table_path in ("batch/order.csv/000000000000", "stream/order_lines"):
        assert spark.read.parquet(f"{target}/{table_path}").count() == len(
            ROWS["order_lines"]
        )


def test_stream_processes_available_data_and_prints_result(
    spark, tmp_path, target, capsys
):
    create_example_marketplace(spark).order_lines.write.parquet(
        str(tmp_path / "order_lines.parquet")
    )
    assert main(["stream", "order-count", str(tmp_path), target, *JANUARY_ARGS]) == 0
    assert "|2018-01|4|" in capsys.readouterr().out.replace(" ", "")
