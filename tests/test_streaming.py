"""Test streaming jobs against batch results, including replay of a written batch after a crash."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stallbook import Marketplace
from stallbook.config import DEFAULT_CONFIG
from stallbook.session import session_settings
from stallbook.streaming import totals
from stallbook.streaming.clock import Clock, ClockRule
from stallbook.streaming.job import read_table_stream
from stallbook.streaming.landing import OrderLandingStream
from stallbook.streaming.month_close import MonthCloseStream
from stallbook.streaming.recent_sales import RecentListingSalesStream
from tests.support.compare import (
    to_multiset,
    connect_duckdb,
    run_reference_sql,
    collect_tuples,
)
from tests.support.example import (
    FILES,
    ROWS,
    create_example_marketplace,
    make_listing,
    make_sale,
    table,
)

BATCH_REFERENCE_SQL = {
    totals.SellerGmvStream: """
        SELECT seller_id, sale_month, count(*), sum(amount) FROM sales
        WHERE seller_id IS NOT NULL AND sale_month IS NOT NULL GROUP BY ALL""",
    totals.OrderCountStream: """
        SELECT sale_month, count(DISTINCT order_number) FROM sales
        WHERE order_number IS NOT NULL AND sale_month IS NOT NULL GROUP BY ALL""",
    totals.ShopListingsStream: """
        SELECT shop_id, min(created_at), max(created_at),
               count(sku) FILTER (listed_month = '2018-01'),
               count(sku) FILTER (listed_month = '2017-12'), count(sku)
        FROM listings WHERE shop_id IS NOT NULL AND listed_month IS NOT NULL GROUP BY ALL""",
    totals.ManagerDailyGmvStream: """
        SELECT manager, sale_day, count(*), coalesce(sum(amount), 0)
        FROM sales JOIN (SELECT DISTINCT seller_id, manager FROM managed) USING (seller_id)
        WHERE sale_day IS NOT NULL GROUP BY ALL""",
    RecentListingSalesStream: """
        SELECT manager, lines_sold FROM manager_kpis WHERE report_month = '2018-01'""",
}


def crash_and_resume(job, in_batch):
    """Crash after a batch is written but before it is committed to the checkpoint, then resume."""
    write_batch = job.write_batch

    def write_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id == in_batch:
            raise InterruptedError("crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "write_batch", write_and_crash)
        with pytest.raises(StreamingQueryException, match="crash"):
            job.catch_up()
    job.catch_up()


def append_input_file(spark, input_dir, table_name, rows):
    table(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
        str(input_dir / table_name)
    )


def read_input_streams(spark, input_dir, *table_names, **options):
    for name in table_names:
        (input_dir / name).mkdir(exist_ok=True)
    return {
        name: read_table_stream(spark, str(input_dir / name), name, **options)
        for name in table_names
    }


@pytest.mark.parametrize(
    "job_type", BATCH_REFERENCE_SQL, ids=lambda job_type: job_type.__name__
)
def test_stream_matches_batch_result_after_crash(
    spark, awkward_dump, tmp_path, target, job_type
):
    market = Marketplace.read(spark, awkward_dump, DEFAULT_CONFIG)
    table_names = ["order_lines", "products"]
    for name in table_names:
        market.open_table(name).repartition(3).write.parquet(str(tmp_path / name))
    streams = read_input_streams(spark, tmp_path, *table_names, files_per_batch=1)
    job = job_type(market.with_tables(**streams), target)
    job.table.compact_every = 2
    crash_and_resume(job, in_batch=1)
    assert job.table.next_version() == 3
    assert to_multiset(job.read()) == to_multiset(
        run_reference_sql(awkward_dump, "manager_kpis", BATCH_REFERENCE_SQL[job_type])
    )


def test_sale_joins_listing_regardless_of_arrival_order(spark, tmp_path, target):
    streams = read_input_streams(spark, tmp_path, "order_lines", "products")
    job = RecentListingSalesStream(
        create_example_marketplace(spark).with_tables(**streams), target
    )
    for table_name, row, lines_sold in [
        ("order_lines", make_sale(seller="u3"), 0),
        ("products", make_listing(), 1),
        ("order_lines", make_sale(seller="u3"), 2),
    ]:
        append_input_file(spark, tmp_path, table_name, [row])
        job.catch_up()
        assert dict(job.read().collect()) == {"Ada": 0, "Zoé": 0, "Ben": lines_sold}


@pytest.mark.parametrize("keeps_running", [False, True])
@pytest.mark.parametrize(
    "job_type, january, february",
    [
        (totals.ShopListingsStream, [("s1", 3, 1, 4)], [("s1", 1, 3, 5)]),
        (RecentListingSalesStream, [("Ben", 3)], [("Ben", 2)]),
    ],
)
def test_report_month_rolls_over_on_cutoff_day(
    spark, tmp_path, target, job_type, january, february, keeps_running
):
    def create_job(run_day):
        market = create_example_marketplace(spark).with_config(
            run_date=date(2018, 2, run_day), managers=("Ben",)
        )
        streams = read_input_streams(spark, tmp_path, "order_lines", "products")
        return job_type(market.with_tables(**streams), target)

    def append_inputs(listings, sales):
        append_input_file(
            spark,
            tmp_path,
            "products",
            [make_listing(sku=sku, at=ts) for sku, ts in listings],
        )
        append_input_file(
            spark,
            tmp_path,
            "order_lines",
            [make_sale("o", ts, sku, "u3") for sku, ts in sales],
        )

    def collect_metrics(df):
        return collect_tuples(df.drop("first_listed_at", "last_listed_at"))

    listings = [
        ("a", "2017-12-09"),
        ("b", "2018-01-09"),
        ("c", "2018-01-10"),
        ("d", "2018-01-11"),
    ]
    append_inputs(
        listings, [("a", "2017-12-20"), ("a", "2018-01-20"), ("b", "2018-01-21")]
    )
    initial_job = create_job(4)
    query = initial_job.start("0 seconds")
    try:
        query.processAllAvailable()
        assert collect_metrics(initial_job.read()) == january
        if not keeps_running:
            query.stop()
            query = create_job(5).start("0 seconds")
        append_inputs([("e", "2018-02-05")], [("a", "2018-02-05"), ("e", "2018-02-05")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        collect_metrics(create_job(5).read())
        == collect_metrics(initial_job.read("2018-02"))
        == february
    )


def test_state_keeps_initial_shuffle_partitions_and_pruning_skips_earlier_runs(
    spark, tmp_path, target
):
    def run_job(order_numbers):
        for order_number in order_numbers:
            append_input_file(spark, tmp_path, "order_lines", [make_sale(order_number)])
        streams = read_input_streams(spark, tmp_path, "order_lines", files_per_batch=1)
        job = totals.OrderCountStream(
            create_example_marketplace(spark).with_tables(**streams), target
        )
        job.table.compact_every = 1
        job.start(prune=True).awaitTermination()
        return job

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        run_job("a")
    job = run_job("bcda")
    assert sorted(
        partition.name for partition in Path(target).glob("progress/state/0/[0-9]*")
    ) == list("012")
    assert collect_tuples(job.read()) == [("2018-01", 4)]
    assert [Path(folder).name for folder in job.table.superseded()] == [
        "000000000000-changes"
    ]


def test_watermark_requires_minimum_order_count_across_batches():
    policy, watermark = ClockRule(), Clock()
    for day in (date(2018, 1, 6), date(2019, 1, 6)):
        watermark = watermark.after({day: 1}, policy)
    assert watermark.day is None
    for day in (7, 8, 9):
        watermark = watermark.after({date(2018, 1, day): 1}, policy)
    assert watermark.day == date(2018, 1, 8)
    assert watermark.after({date(2017, 1, 1): 500}, policy) == Clock(date(2018, 1, 8))
    assert (
        watermark.after(
            {date(2019, 1, 1): 500}, ClockRule(not_after=date(2018, 12, 31))
        )
        == watermark
    )


def test_watermark_tracks_arrival_date_despite_mistyped_years(large_dump):
    daily_arrivals = connect_duckdb(large_dump).sql("""
        SELECT CAST(arrived_at[:10] AS DATE) AS today, map(list(day), list(orders)) FROM (
            SELECT arrived_at[:10] AS arrived_at, TRY_CAST(ordered_at[:10] AS DATE) AS day,
                   count(DISTINCT order_number) AS orders
            FROM order_arrivals WHERE day IS NOT NULL GROUP BY 1, 2
        ) GROUP BY today ORDER BY today""")
    watermark, future_dated_batches = Clock(), 0
    for arrival_date, order_counts in daily_arrivals.fetchall():
        watermark = watermark.after(order_counts, ClockRule())
        future_dated_batches += (max(order_counts) - arrival_date).days > 300
        assert watermark.day is None or 0 <= (arrival_date - watermark.day).days <= 10
    assert future_dated_batches > 0


def test_month_closes_on_cutoff_day_and_late_lines_go_to_corrections(
    spark, tmp_path, target
):
    streams = read_input_streams(spark, tmp_path, "order_lines")
    job = MonthCloseStream(
        create_example_marketplace(spark).with_tables(**streams), target
    )

    def get_january_totals():
        return collect_tuples(
            job.read().filter("report_month = '2018-01'").drop("report_month")
        )[0]

    def make_orders(day, count=3):
        return [make_sale(f"{day}/{i}", day) for i in range(count)]

    append_input_file(
        spark, tmp_path, "order_lines", [make_sale("o1"), make_sale("o9", "2019-01-06")]
    )
    append_input_file(spark, tmp_path, "order_lines", make_orders("2018-02-04"))
    job.catch_up()
    assert get_january_totals() == (False, 1, 1, Decimal(10), 0, Decimal(0))
    assert (
        dict(job.read().select("report_month", "line_count").collect())["2019-01"] == 1
    )

    append_input_file(
        spark,
        tmp_path,
        "order_lines",
        [make_sale("o1"), make_sale("o3"), *make_orders("2018-02-05")],
    )
    crash_and_resume(job, in_batch=1)
    assert get_january_totals() == (True, 2, 3, Decimal(30), 0, Decimal(0))
    assert collect_tuples(job.read().filter("is_closed").select("report_month")) == [
        ("2018-01",)
    ]

    append_input_file(
        spark,
        tmp_path,
        "order_lines",
        [make_sale("o5", gmv="7"), make_sale("o6", "2018-02-01")],
    )
    crash_and_resume(job, in_batch=2)
    assert get_january_totals() == (True, 2, 3, Decimal(30), 1, Decimal(7))
    assert collect_tuples(job.corrections().select("order_number")) == [("o5",)]


def test_order_files_are_ingested_exactly_once(spark, tmp_path, target):
    input_dir = tmp_path / "inbox"
    header = FILES["order.csv"].splitlines()[0]
    input_dir.mkdir()
    job = OrderLandingStream(spark, str(input_dir), target)
    (input_dir / "1.csv").write_text(FILES["order.csv"])
    job.catch_up()

    # Synthetic second batch: a duplicate file, and one with reversed columns and a corrupt record.
    (input_dir / "2.csv").write_text(FILES["order.csv"])
    reversed_header = ",".join(reversed(header.split(",")))
    (input_dir / "3.csv").write_text(
        f'{reversed_header}\n1,u1,"k\n1",NEW,paid,soon,o9\nbad"quote\n'
    )
    crash_and_resume(job, in_batch=1)

    expected = [(row[1][:7], *row) for row in ROWS["order_lines"]] * 2
    expected.append(("unknown", "o9", "soon", "paid", "NEW", "k\n1", "u1", "1"))
    assert to_multiset(job.read()) == to_multiset(expected)
    assert collect_tuples(job.rejected().select("line_number", "reason")) == [
        (4, "broken_quoting")
    ]
