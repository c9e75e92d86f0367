"""Tests for write job reruns, failure recovery and validation. Malformed values are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error, rand, when

from stallbook.errors import UnpublishedMonthError, UnreadableValueError
from stallbook.jobs import backfill, publish
from stallbook.jobs.export import export_publication, read_exported_cells
from stallbook.jobs.intake import DumpStore
from stallbook.jobs.net_lines import (
    net_lines_table,
    write_net_lines,
    read_invalid_lines,
)
from stallbook.jobs.outputs import FINISHED, STARTED, OutputTables
from stallbook.jobs.product_merge import ProductTable
from stallbook.plans.scorecard import shop_report
from tests.support.compare import to_multiset, collect_tuples
from tests.support.example import (
    EXPECTED_REPORT_ROWS,
    ROWS,
    create_example_marketplace,
    make_listing,
    make_sale,
    table,
)

EXPECTED_RECEIPT = [
    ("shop_report", "2018-01", 5, 85, 3),
    ("recent_listing_sales", "2018-01", 3, 3, 7),
    ("monthly_order_count", "2018-01", 1, 1, 4),
]


def test_interrupted_publish_is_detected_and_completed_by_rerun(
    spark, target, tmp_path
):
    outputs = OutputTables(spark, target)

    def interrupt(_):
        raise InterruptedError

    publish.publish_month(
        create_example_marketplace(
            spark, order_lines=[make_sale()], shops=ROWS["shops"][:1]
        ),
        target,
    )
    with pytest.raises(InterruptedError):
        publish.publish_month(
            create_example_marketplace(spark), target, on_written=interrupt
        )
    assert outputs.state("2018-01") == STARTED
    assert outputs.reports.read().count() == 5
    assert collect_tuples(outputs.order_history.read()) == [("2018-01", 1)]
    with pytest.raises(UnpublishedMonthError, match="unfinished"):
        export_publication(spark, target, str(tmp_path / "csv"), "2018-01", ["Ada"])

    assert to_multiset(
        publish.publish_month(create_example_marketplace(spark), target)
    ) == to_multiset(EXPECTED_RECEIPT)
    assert outputs.state("2018-01") == FINISHED


def test_compute_failure_preserves_previous_publication(spark, target):
    market = create_example_marketplace(spark)
    outputs = OutputTables(spark, target)
    publish.publish_month(market, target)
    failing_df = market.order_lines.withColumn(
        "order_number", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        publish.publish_month(market.with_tables(order_lines=failing_df), target)
    assert (outputs.state("2018-01"), to_multiset(outputs.receipt("2018-01"))) == (
        FINISHED,
        to_multiset(EXPECTED_RECEIPT),
    )


def test_publish_scans_products_twice_and_other_tables_once(spark, target):
    market = create_example_marketplace(spark).with_config(strict=True)
    scan_accumulators = {name: spark.sparkContext.accumulator(0) for name in ROWS}

    def with_scan_counter(name):
        def count_scan(batches, accumulator=scan_accumulators[name]):
            accumulator.add(1)
            yield from batches

        df = market.open_table(name)
        return df.coalesce(1).mapInArrow(count_scan, df.schema)

    instrumented_market = market.with_tables(
        **{name: with_scan_counter(name) for name in ROWS}
    )
    assert to_multiset(
        publish.publish_month(instrumented_market, target)
    ) == to_multiset(EXPECTED_RECEIPT)
    scan_counts = {
        name: accumulator.value for name, accumulator in scan_accumulators.items()
    }
    assert scan_counts == {"order_lines": 1, "products": 2, "shops": 1, "managers": 1}


def test_export_requires_publication_and_overwrites_previous_export(
    spark, target, tmp_path
):
    destination = str(tmp_path / "csv")
    with pytest.raises(UnpublishedMonthError):
        export_publication(spark, target, destination, "2018-01", ["Ada"])
    assert not Path(destination).exists()
    for market in (
        create_example_marketplace(spark),
        create_example_marketplace(spark, shops=[]),
    ):
        publish.publish_month(market, target)
        export_publication(spark, target, destination, "2018-01", ["Ada", "Newcomer"])
    assert to_multiset(
        read_exported_cells(spark, destination).select("column_name", "cell_text")
    ) == to_multiset(
        [
            *[("report_month", "2018-01")] * 2,
            ("Ada", "0"),
            ("Newcomer", "0"),
            ("order_count", "4"),
        ]
    )


def test_dump_store_accepts_only_fresh_and_complete_dumps(spark, target):
    store = DumpStore(spark, target)

    def ingest_dump(lines, day, **tables):
        dump = create_example_marketplace(spark, order_lines=lines).with_tables(
            **tables
        )
        check_results_df = store.offer(dump.open_table, date(2018, 1, day))
        return collect_tuples(check_results_df.filter("source_table = 'order_lines'"))[
            0
        ][4:]

    assert ingest_dump([make_sale()] * 100, 17) == (False, False, True, 100)
    assert ingest_dump([make_sale()] * 100 + [make_sale(at="2019-01-18")], 18) == (
        True,
        False,
        False,
        100,
    )
    assert ingest_dump([make_sale()] * 97, 17) == (False, True, False, 100)
    failing_expr = when(rand() >= 0, raise_error("stopped")).cast("string")
    failing_df = (
        create_example_marketplace(spark)
        .shops.repartition(2)
        .withColumn("slug", failing_expr)
    )
    with pytest.raises(Exception, match="stopped"):
        ingest_dump([make_sale()] * 200, 17, shops=failing_df)
    assert ingest_dump([make_sale()] * 98, 17) == (False, False, True, 98)


def test_empty_report_clears_only_its_month_partition(spark, target):
    february_market = create_example_marketplace(spark).with_config(
        run_date=date(2018, 2, 17)
    )
    assert publish.write_month_snapshot(create_example_marketplace(spark), target) == (
        5,
        85,
    )
    assert publish.write_month_snapshot(february_market, target) == (5, 85)
    assert publish.write_month_snapshot(
        create_example_marketplace(spark, shops=[]), target
    ) == (0, 0)
    reports_df = OutputTables(spark, target).reports.read()
    assert to_multiset(reports_df.select("report_month")) == {("2018-02",): 5}


def test_failed_validation_writes_nothing_to_target(spark, target):
    december_market = create_example_marketplace(spark).with_config(
        run_date=date(2018, 1, 4)
    )
    with pytest.raises(UnreadableValueError, match="oops"):
        publish.publish_month(december_market.with_config(strict=True), target)
    check_results_df = publish.publish_if_clean(december_market, target)
    assert collect_tuples(check_results_df.filter("NOT passed")) == [
        ("line_amount", 1, False, False)
    ]
    assert not Path(target).exists()


def test_publish_if_clean_publishes_valid_input(spark, target):
    check_results_df = publish.publish_if_clean(
        create_example_marketplace(spark), target
    )
    assert to_multiset(check_results_df.select("passed", "published")) == {
        (True, True): 4
    }
    assert to_multiset(OutputTables(spark, target).receipt("2018-01")) == to_multiset(
        EXPECTED_RECEIPT
    )


def test_backfill_overwrites_only_requested_months(spark, target):
    outputs = OutputTables(spark, target)
    empty_market = create_example_marketplace(spark, order_lines=[], shops=[])
    for job in (backfill.backfill_scorecards, backfill.backfill_kpi_histories):
        job(create_example_marketplace(spark), target, "2017-11", "2018-01")
        job(empty_market, target, "2017-11", "2017-12")
    assert to_multiset(outputs.scorecards.read().select("report_month")) == {
        ("2018-01",): 5
    }
    order_counts = dict(outputs.order_history.read().collect())
    assert order_counts == {"2017-11": 0, "2017-12": 0, "2018-01": 4}
    manager_sales_df = outputs.manager_history.read().filter("lines_sold > 0")
    assert to_multiset(manager_sales_df) == to_multiset(
        [("2018-01", "Ada", 2), ("2018-01", "Zoé", 5)]
    )


def test_two_months_of_stored_net_lines_reproduce_report(spark, target):
    market = create_example_marketplace(
        spark,
        order_lines=[*ROWS["order_lines"], make_sale(at="soon"), make_sale(at=None)],
    )
    recent_lines_df = write_net_lines(market, target).read(*market.config.period)
    assert not any("2017-11" in file for file in recent_lines_df.inputFiles())
    stored_sales_market = create_example_marketplace(
        spark, order_lines=[]
    ).with_stored_sales(recent_lines_df)
    assert collect_tuples(shop_report(stored_sales_market)) == EXPECTED_REPORT_ROWS
    invalid_df = read_invalid_lines(spark, target).select("ordered_at", "gmv")
    assert to_multiset(invalid_df) == to_multiset(
        [("soon", "10"), (None, "10"), ("2017-11-30 12:00:00", "oops")]
    )


def test_failed_overwrite_preserves_stored_net_lines(spark, target):
    market = create_example_marketplace(spark)
    write_net_lines(market, target)
    failing_expr = when(rand() >= 0, raise_error("stopped")).cast("string")
    failing_df = market.order_lines.repartition(2).withColumn("sku", failing_expr)
    with pytest.raises(Exception, match="stopped"):
        write_net_lines(market.with_tables(order_lines=failing_df), target)
    assert net_lines_table(spark, target).read().count() == 8


def test_product_merge_tracks_changes_across_dumps(spark, target):
    products = ProductTable(spark, target)

    def make_dump(**prices):
        return table(
            spark, "products", [make_listing(id_, price=p) for id_, p in prices.items()]
        )

    def read_state():
        return {
            row.product_id: (row.change_kind, row.price)
            for row in products.read().collect()
        }

    products.load(make_dump(a="1", b="1", c="1"))
    products.merge(make_dump(a="1", b="1", c="1"))
    assert read_state() == dict.fromkeys("abc", ("unchanged", "1"))

    expected = {
        "a": ("unchanged", "1"),
        "b": ("updated", None),
        "c": ("deleted", "1"),
        "d": ("inserted", "2"),
    }
    for _ in range(2):
        products.merge(make_dump(a="1", b=None, d="2"))
        assert read_state() == expected

    failing_expr = when(rand() >= 0, raise_error("stopped")).cast("string")
    with pytest.raises(Exception, match="stopped"):
        products.merge(
            make_dump(a="9").repartition(2).withColumn("price", failing_expr)
        )
    assert read_state() == expected

    products.merge(make_dump(b=None, c="3", d="2"))
    assert read_state() == {
        "a": ("deleted", "1"),
        "b": ("unchanged", None),
        "c": ("inserted", "3"),
        "d": ("unchanged", "2"),
    }
