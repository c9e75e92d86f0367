"""Test the audits and exact analyses on the example data against hand-calculated results.

All rows are synthetic. In the expected rows, ``-`` represents null.
"""

from decimal import Decimal

import pytest

from stallbook.audits.changes import order_dump_diff
from stallbook.audits.coverage import gmv_reconciliation, manager_lookup_audit
from stallbook.catalog import discover_queries
from stallbook.plans.shops import summarize_duplicated_shops
from tests.support.awkward import write_tables
from tests.support.compare import to_multiset
from tests.support.example import (
    FILES,
    ROWS,
    create_example_marketplace,
    make_sale,
    shop,
)

EXPECTED = {
    "manager_portfolio": """
        Ada 2 0 1 2 1 120.5 49.5
        Zoé 2 0 2 2 2 165.75 49.5
        Ben 1 0 0 1 1 0 0""",
    "top_shops_per_manager": """
        Ada 1 s1 120.5 1 49.5
        Zoé 1 s4 120.5 1 49.5
        Zoé 2 s2 45.25 - -""",
    "gmv_rollup_by_shop_type": """
        0 - - - 5 4 165.75
        1 Ada - - 2 2 120.5
        1 Zoé - - 2 2 165.75
        1 Ben - - 1 1 0
        2 Ada pro - 1 1 120.5
        2 Ada private - 1 1 0
        2 Zoé pro - 1 1 120.5
        2 Zoé private - 1 1 45.25
        2 Ben pro - 1 1 0
        3 Ada pro dealer 1 1 120.5
        3 Ada private - 1 1 0
        3 Zoé pro dealer 1 1 120.5
        3 Zoé private - 1 1 45.25
        3 Ben pro maker 1 1 0""",
    "recent_listing_sell_through": """
        s1 Ada 2 2 1
        s2 Zoé 2 1 0.5
        s3 Ben 0 0 -
        s4 Zoé 0 0 -
        s7 Ada 0 0 -""",
    "dormant_managed_shops": "s7 Ada - - 0",
    "days_to_first_sale": """
        s1 Ada 2017-06-10 2017-11-30 173
        s2 Zoé 2017-12-02 2018-01-09 38
        s3 Ben - - -
        s4 Zoé 2018-02-02 - -
        s7 Ada - - -""",
    "shop_commission": """
        s1 Ada 2 120.5 24.1
        s2 Zoé 1 40.25 10.06
        s3 Ben 0 0 0
        s4 Zoé 0 0 0
        s7 Ada 0 0 0""",
    "shop_cohort_activity": """
        2017-06 0 1 1 1 1
        2017-06 6 1 1 1 1
        2017-06 7 1 1 1 1
        2017-12 0 1 1 1 1
        2017-12 1 1 1 2 1
        2018-01 0 1 1 1 1
        2018-02 0 1 1 1 1""",
    "linked_shop_groups": """
        s1 s1 2 1
        s2 s2 1 1
        s3 s3 1 1
        s4 s1 2 1
        s5 s5 1 1
        s6 s6 1 1
        s7 s7 1 1""",
    "top_unmanaged_sellers": "u5 1 90 1 1",
    "seller_cancellation_rates": """
        u1 2017-11 1 0 0 0 0
        u1 2017-12 1 0 0 0 0
        u1 2018-01 2 0 0 0 0.1429
        u2 2018-01 3 1 75 0.3333 0.1429
        u3 2018-01 1 0 0 0 0.1429
        u5 2018-01 1 0 0 0 0.1429""",
    "seller_growth_accounting": """
        2017-11 new 1 0 0
        2017-12 retained 1 49.5 0
        2018-01 retained 1 120.5 49.5
        2018-01 new 3 135.25 0""",
    "seller_gmv_concentration": """
        u1 1 170 170 0.5569 0.5569
        u5 2 90 260 0.2948 0.8518
        u2 3 45.25 305.25 0.1482 1""",
    "seller_rolling_gmv": """
        u1 2017-11-30 1 0 0 0
        u1 2017-12-31 1 49.5 49.5 49.5
        u1 2018-01-06 2 120.5 170 170
        u2 2018-01-09 1 40.25 40.25 40.25
        u2 2018-01-14 1 5 45.25 45.25
        u3 2018-01-13 1 0 0 0
        u5 2018-01-12 1 90 90 90""",
    "marketplace_monthly_totals": """
        2017-06 0 0 0 0 1 1 -
        2017-11 1 1 1 0 0 0 -
        2017-12 1 1 1 49.5 2 1 -
        2018-01 6 4 4 255.75 4 1 5.1667
        2018-02 0 0 0 0 1 1 0""",
    "order_basket_profile": """
        2017-11 1 1 0 0 0
        2017-12 1 1 0 49.5 49.5
        2018-01 1 3 0 130.25 40.25
        2018-01 2 1 0 120.5 120.5""",
    "replay_daily_order_count": """
        2018-01-04 2017-12 1 49.5
        2018-01-06 2018-01 0 0
        2018-01-07 2018-01 1 120.5
        2018-02-04 2018-01 4 255.75""",
    "line_listing_asof": """
        o1 2018-01-06 10:00:00 k1 100 p1 100 210 0
        o1 2018-01-06 10:00:00 k3 20.5 p3 20 5 -0.5
        o2 2017-12-31 23:59:59 k2 49.5 p2 50 0 0.5
        o3 2018-01-09 12:00:00 k7 40.25 p8 40 1 -0.25
        o6 2018-01-12 12:00:00 k11 90 p11 90 2 0
        o7 2017-11-30 12:00:00 k1 - p1 100 173 -
        o8 2018-01-13 12:00:00 k9 - - - - -
        - 2018-01-14 12:00:00 - 5 - - - -""",
    "unsold_listing_ageing": "s4 1 1 0 0 0 60 2",
    "extract_header_audit": "order.csv Note 4 1 1 1",
    "quarantine_unreadable_values": "order_lines o7 gmv oops False",
    "column_profile": """
        order_lines seller_id 10 0 4 2 u1 4
        shops seller_id 7 0 6 2 u1 2
        shops pro_type 7 3 2 6 dealer 3""",
    "status_coverage": """
        order_lines paid CANCELLED False 1 75 2018-01 2018-01
        order_lines unpaid NEW False 1 75 2018-01 2018-01
        products - draft False 1 15 2018-01 2018-01
        products - published True 4 240 2017-12 2018-02
        products - rejected False 1 10 2017-01 2017-01""",
    "orphan_key_audit": """
        order_lines.sku 10 1 0 8 1 0
        order_lines.seller_id 10 0 0 6 4 0
        products.shop_id 11 0 0 11 0 0
        shops.am_id 7 1 0 6 0 0""",
    "shared_sku_audit": "k7 2 1 2017-12-02T08:00:00.000Z 2018-01-08T08:00:00.000Z 1",
    "recent_listing_lines": """
        Ada o1 2018-01-06 10:00:00 k3 u1 1 1
        Ada o2 2017-12-31 23:59:59 k2 u1 1 1
        Zoé o1 2018-01-06 10:00:00 k3 u1 1 1
        Zoé o2 2017-12-31 23:59:59 k2 u1 1 1
        Zoé o3 2018-01-09 12:00:00 k7 u2 1 2
        Zoé - 2018-01-14 12:00:00 - u2 1 1""",
    "double_count_audit": """
        Ada 2 2 0 0 0
        Zoé 5 3 1 0 1
        Ben 0 0 0 0 0""",
    "order_dump_diff": """
        o2 2017-12-31 23:59:59 paid DELIVERED k2 u1 49.50 0 1
        o4 2018-01-10 12:00:00 paid SHIPPED k6 u2 75.00 1 0
        o4 2018-01-10 12:00:00 paid CANCELLED k6 u2 75.00 0 1""",
    "month_restatement": """
        2017-11 1 1 0 0 0 0
        2017-12 0 1 1 0 0 49.5
        2018-01 5 4 0 1 330.75 255.75""",
    "shop_portfolio_moves": """
        s1 Zoé Ada moved
        s3 - Ben gained
        s5 Ada - released
        s8 Ben - deleted""",
    "scorecard_restatement": """
        s1 Ada 1 1 - 49.5
        s2 Zoé 0 1 - -
        s4 Zoé 0 0 - 49.5""",
}

# Restrict large results to the subset that was calculated by hand.
RESULT_FILTERS = {
    "replay_daily_order_count": lambda df: df.filter(
        "run_date IN ('2018-01-04', '2018-01-06', '2018-01-07', '2018-02-04')"
    ),
    "extract_header_audit": lambda df: df.drop("header_line", "missing_columns"),
    "column_profile": lambda df: df.filter("column_name IN ('seller_id', 'pro_type')"),
    "status_coverage": lambda df: df.filter("NOT is_counted OR row_count > 1"),
}


@pytest.fixture(scope="module")
def two_dumps(tmp_path_factory):
    """Write two dumps, between which o2 and p7 arrive late, o4 is cancelled and four shops change."""
    lines = [row for row in ROWS["order_lines"] if row[0] != "o2"]
    prior_shops = [row for row in ROWS["shops"] if row[0] not in ("s1", "s3", "s5")]
    prior_shops += (
        shop("s1", "u1", "a2"),
        shop("s5", "u5", "a1"),
        shop("s8", "u8", "a3"),
    )
    header = f"{FILES['order.csv'].splitlines()[0]},Note"
    records = ['1,2,3,4,5,6,7,"a,\nb"', "1,2", "1,2,3,4,5,6,7,8,9", 'a"b', " "]
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        **ROWS,
        prior_order_lines=[
            ["SHIPPED" if v == "CANCELLED" else v for v in row] for row in lines
        ],
        prior_products=[row for row in ROWS["products"] if row[0] != "p7"],
        prior_shops=prior_shops,
        extract_records=[("order.csv", header, record) for record in records],
    )


def assert_rows(actual_df, expected):
    def format_value(value):
        if isinstance(value, float | Decimal):
            return f"{round(float(value), 4):g}"
        return "-" if value is None else str(value)

    actual = sorted(" ".join(map(format_value, row)) for row in actual_df.collect())
    assert actual == sorted(line.strip() for line in expected.strip().splitlines())


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, two_dumps, name):
    df = discover_queries()[name](spark, two_dumps)
    assert_rows(
        RESULT_FILTERS[name](df) if name in RESULT_FILTERS else df, EXPECTED[name]
    )


def test_dump_diff_counts_duplicates_and_distinguishes_null_from_empty(spark):
    def diff_dumps(prior, current):
        dumps = (
            create_example_marketplace(spark, order_lines=lines)
            for lines in (prior, current)
        )
        return to_multiset(order_dump_diff(*dumps))

    null_row, blank_row = (None,) * 7, ("",) * 7
    prior = [
        null_row,
        null_row,
        make_sale(),
        make_sale(sku=None),
        make_sale(gmv="120.5"),
    ]
    current = [
        null_row,
        blank_row,
        make_sale(),
        make_sale(),
        make_sale(sku=None),
        make_sale(gmv="120.50"),
    ]
    assert diff_dumps(prior, current) == to_multiset(
        [
            (*null_row, 2, 1),
            (*blank_row, 0, 1),
            (*make_sale(), 1, 2),
            (*make_sale(gmv="120.5"), 1, 0),
            (*make_sale(gmv="120.50"), 0, 1),
        ]
    )
    assert diff_dumps([], [null_row, null_row]) == to_multiset([(*null_row, 0, 2)])
    assert not diff_dumps(current, current) and not diff_dumps([], [])


def test_gmv_reconciliation_covers_all_sales_in_month(spark):
    extra_sales = [
        make_sale(seller="u9", gmv="3"),
        make_sale(seller="u0", gmv="2"),
        make_sale(seller=None, gmv="1"),
    ]
    lines = [*ROWS["order_lines"], *extra_sales]
    shops = [*ROWS["shops"], shop("s9", "u9"), shop("s9", "u9")]
    assert_rows(
        gmv_reconciliation(
            create_example_marketplace(spark, order_lines=lines, shops=shops)
        ),
        """
        several_managed_shops 1 2 120.5 241
        one_managed_shop 2 3 45.25 45.25
        unmanaged 1 1 90 0
        only_repeated_shops 1 1 3 0
        without_shop 1 1 2 0
        no_seller 0 1 1 0""",
    )


def test_audits_report_manager_lookup_issues_and_affected_shops(spark):
    lookup = [("a1", "Ada"), ("a1", "Ben"), ("a2", "Zoe"), ("a3", "Ben"), ("a4", "Eve")]
    marketplace = create_example_marketplace(spark, managers=[*lookup, ("a9", " ada")])
    assert_rows(
        manager_lookup_audit(marketplace),
        """
        a1 Ada repeated_id 2
        a1 Ben repeated_id 2
        a2 Zoe near_miss 2
        a9  ada near_miss 0""",
    )
    assert_rows(
        summarize_duplicated_shops(marketplace.assignments), "s1 2 1 2\ns7 2 1 2"
    )
