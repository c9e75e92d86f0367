"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from stallbook.analytics import queries
from tests.support.awkward import write_tables
from tests.support.compare import run_reference_sql
from tests.support.example import make_sale


@pytest.fixture(scope="module")
def crowded_dump(tmp_path_factory):
    """Write a dump whose monthly cardinality far exceeds the capacity of the sketches."""
    sellers = [f"small{n}" for n in range(60_000)]
    sellers += [
        f"large{line_count}"
        for line_count in range(100, 500, 10)
        for _ in range(line_count)
    ]
    lines = [
        make_sale(
            f"o{n}",
            f"2018-0{n % 2 + 1}-10",
            f"k{n // 3}",
            seller,
            str(n * 7919 % 50_000),
        )
        for n, seller in enumerate(sellers)
    ]
    lines.sort(key=lambda line: line[-1])
    return write_tables(tmp_path_factory.mktemp("crowded"), order_lines=lines)


@pytest.fixture(params=["crowded_dump", "sample_dump", "awkward_dump", "empty_dump"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    expected = run_reference_sql(
        folder,
        "sales",
        """SELECT m.sale_month, count(*) FILTER (own), count(DISTINCT order_number) FILTER (own),
                  count(DISTINCT seller_id) FILTER (own), count(DISTINCT sku) FILTER (own),
                  count(DISTINCT seller_id), count(DISTINCT sku)
           FROM (SELECT DISTINCT sale_month, month_start FROM sales) m
           JOIN sales n ON datediff('month', n.month_start, m.month_start) IN (0, 1),
           LATERAL (SELECT n.sale_month = m.sale_month AS own)
           GROUP BY ALL ORDER BY ALL""",
    )
    actual = sorted(queries.approx_monthly_distincts(spark, folder).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for estimates, exact_counts in zip(actual, expected, strict=True):
        assert estimates[2:] == pytest.approx(exact_counts[2:], rel=0.05)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = """SELECT sale_month, list(value ORDER BY value)
             FROM (SELECT sale_month, order_number, sum(amount) AS value FROM sales GROUP BY ALL)
             WHERE COLUMNS(*) IS NOT NULL GROUP BY sale_month"""
    values_by_month = dict(run_reference_sql(folder, "sales", sql))
    actual = queries.approx_order_value_quantiles(spark, folder).collect()
    assert {row[0]: row[1] for row in actual} == {
        m: len(v) for m, v in values_by_month.items()
    }
    for month, count, *estimates in actual:
        values = values_by_month[month]
        tolerance = 0.002 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_finds_all_heavy_hitters_and_excludes_low_volume_sellers(spark, folder):
    sql = """SELECT sale_month, seller_id, count(*), sum(count(*)) OVER (PARTITION BY sale_month)
             FROM sales WHERE sale_month IS NOT NULL AND seller_id IS NOT NULL GROUP BY 1, 2"""
    expected = {row[:2]: row[2:] for row in run_reference_sql(folder, "sales", sql)}
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_heavy_sellers(spark, folder).collect()
    }
    assert actual.keys() >= {
        key for key, (count, total) in expected.items() if count >= 0.005 * total
    }
    for key, (estimate, actual_total) in actual.items():
        count, total = expected[key]
        assert actual_total == total
        assert count >= 0.0025 * total
        assert abs(estimate - count) <= 0.0025 * total
