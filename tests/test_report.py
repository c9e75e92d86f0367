"""Tests for the report against hand-calculated results. Malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from stallbook import Marketplace
from stallbook.audits.quarantine import quarantine_unreadable_values
from stallbook.errors import DuplicateKeyError, MissingColumnError, UnreadableValueError
from stallbook.plans import faults, kpis, queries, scorecard
from stallbook.sources.tables import TABLE_COLUMNS
from tests.support.awkward import write_tables
from tests.support.compare import to_multiset, collect_tuples
from tests.support.example import (
    CONFIG,
    EXPECTED_REPORT_ROWS,
    ROWS,
    create_example_marketplace,
    make_listing,
    make_sale,
)


def test_scorecard(spark):
    columns = [
        "shop_id",
        "first_year",
        "listings_m",
        "listings_prev_m",
        "gmv_m",
        "gmv_2m",
    ]
    assert collect_tuples(
        scorecard.shop_scorecard(create_example_marketplace(spark)).select(columns)
    ) == [
        ("s1", 2017, 1, 1, Decimal("120.50"), Decimal("170.00")),
        ("s2", 2017, 2, 1, Decimal("45.25"), Decimal("45.25")),
        ("s4", 2018, 0, 0, Decimal("120.50"), Decimal("170.00")),
        ("s3", None, 0, 0, None, None),
        ("s7", None, 0, 0, None, None),
    ]


def test_report_text(spark):
    assert (
        collect_tuples(scorecard.shop_report(create_example_marketplace(spark)))
        == EXPECTED_REPORT_ROWS
    )


@pytest.mark.parametrize(
    "setting, month, lines_sold, order_count",
    [
        ({}, "2018-01", [2, 5, 0], 4),
        ({"run_date": date(2018, 2, 4)}, "2018-01", [2, 5, 0], 4),
        ({"run_date": date(2018, 2, 5)}, "2018-02", [1, 3, 0], 0),
        ({"run_date": date(2018, 2, 5), "cutoff_day": 6}, "2018-01", [2, 5, 0], 4),
        ({"net_line_statuses": ("CANCELLED",)}, "2018-01", [0, 1, 0], 1),
        ({"listed_statuses": ("draft",)}, "2018-01", [0, 0, 1], 4),
        ({"managers": ("Other", "Nobody")}, "2018-01", [1, 0], 4),
    ],
)
def test_kpis_respect_config_overrides(spark, setting, month, lines_sold, order_count):
    market = create_example_marketplace(spark).with_config(**setting)
    assert to_multiset(kpis.recent_listing_sales(market)) == to_multiset(
        zip(market.config.managers, lines_sold)
    )
    assert collect_tuples(kpis.monthly_order_count(market)) == [(month, order_count)]


def test_pivot_preserves_manager_order(spark):
    history_df = kpis.recent_listing_sales(
        create_example_marketplace(spark)
    ).withColumn("report_month", lit("2018-01"))
    row = kpis.pivot_manager_kpi(history_df, ["Zoé", "Jean-Luc", "Ada"]).first()
    assert list(row.asDict().items())[1:] == [
        ("zoe", "5"),
        ("jean_luc", "0"),
        ("ada", "2"),
    ]
    with pytest.raises(ValueError, match="distinct column names"):
        kpis.pivot_manager_kpi(history_df, ["Zoé", "Zoe"])


@pytest.mark.parametrize(
    "name, extra_row, error",
    [
        ("shops", ROWS["shops"][0], DuplicateKeyError),
        ("managers", ("a1", "Ada"), DuplicateKeyError),
        ("products", make_listing(at="01/01/2018"), UnreadableValueError),
        ("order_lines", make_sale(at="yesterday"), UnreadableValueError),
        ("order_lines", make_sale(at="2017-12-01", gmv="12,50"), UnreadableValueError),
    ],
)
def test_violation_raises_only_in_strict_mode(spark, name, extra_row, error):
    market = create_example_marketplace(spark, **{name: [*ROWS[name], extra_row]})
    faults.enforce_checks(market)
    with pytest.raises(error):
        faults.enforce_checks(market.with_config(strict=True))


def test_strict_mode_allows_violations_that_cannot_affect_report(spark):
    market = create_example_marketplace(
        spark,
        shops=[*ROWS["shops"], ROWS["shops"][4]],
        products=[
            ("p5", "k5", "01/01/2018", "rejected", "u1", "s1", None, "1"),
            make_listing(at=None),
        ],
        order_lines=[
            make_sale(at="2017-11-30", gmv="oops"),
            make_sale(at=None, gmv="oops"),
            make_sale(gmv=None),
        ],
    )
    faults.enforce_checks(market.with_config(strict=True))


def test_kpi_checks_ignore_malformed_amounts(spark):
    market = create_example_marketplace(
        spark, order_lines=[make_sale(gmv="oops")]
    ).with_config(strict=True)
    faults.enforce_checks(market, faults.MANAGER_KPI_CHECKS)


def test_scorecard_writes_excluded_records_to_violations_table(spark, tmp_path, target):
    folder = write_tables(
        tmp_path, **ROWS | {"shops": [*ROWS["shops"], ROWS["shops"][0]]}
    )
    scorecard_df = queries.shop_scorecard(spark, folder, CONFIG, side_outputs=target)
    assert [row.shop_id for row in scorecard_df.collect()] == ["s2", "s4", "s3", "s7"]
    violations_df = faults.get_violations_table(spark, target).read("2018-01")
    assert to_multiset(
        violations_df.select("check_name", "record_key", "raw_value", "blocks_report")
    ) == to_multiset(
        [("repeated_shop", "s1", "s1", True), ("line_amount", "o7", "oops", False)]
    )


def test_quarantine_stores_full_records_and_is_overwritten_on_rerun(spark, target):
    (quarantined_row,) = quarantine_unreadable_values(
        create_example_marketplace(spark), target
    ).collect()
    expected_record = dict(
        zip(TABLE_COLUMNS["order_lines"], ROWS["order_lines"][7], strict=True)
    )
    assert (quarantined_row.check_name, quarantined_row.record) == (
        "line_amount",
        expected_record,
    )
    assert quarantine_unreadable_values(
        create_example_marketplace(spark, order_lines=[make_sale()]), target
    ).isEmpty()


def test_schema_validation_rejects_table_missing_required_column(spark, target):
    create_example_marketplace(spark).shops.drop("am_id").write.parquet(
        f"{target}/shops.parquet"
    )
    with pytest.raises(MissingColumnError, match="am_id"):
        Marketplace.read(spark, target, CONFIG, verify=True).open_table("shops")
