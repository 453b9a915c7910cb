"""Test that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.helpers import sql_rows
from tillhouse.analytics import queries


@pytest.fixture(params=["large_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(estimated, exact):
    """Assert that estimated and exact rows of (key, line count, *distinct counts) agree.

    Keys and line counts must match exactly. Nonzero distinct counts may differ by 5% or 2, whichever is larger.
    """
    estimated, exact = sorted(estimated.collect()), sorted(exact)
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        for estimate, count in zip(estimated_row[2:], exact_row[2:], strict=True):
            assert abs(estimate - count) <= (
                max(2, 0.05 * count) if count else 0
            ), estimated_row


def test_distinct_counts_by_month_year_and_overall(spark, tables):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT invoice_no), count(DISTINCT customer_key), count(DISTINCT product_key)
        FROM (SELECT *, unnest([strftime(invoice_timestamp, '%Y-%m'), strftime(invoice_timestamp, '%Y'), 'all']) period
              FROM fact_lines)
        GROUP BY 1
    """
    assert_estimates_close(
        queries.approx_monthly_uniques(spark, tables), sql_rows(tables, exact_sql)
    )


def test_rolling_active_customers(spark, tables):
    buyers = defaultdict(list)
    sales_sql = "SELECT invoice_timestamp::DATE, customer_key FROM fact_lines WHERE is_valid_sale AND NOT is_guest_purchase"
    for day, customer in sql_rows(tables, sales_sql):
        buyers[day].append(customer)

    def count_active(day, window_days):
        return len(
            {
                customer
                for lag in range(window_days)
                for customer in buyers.get(day - timedelta(lag), ())
            }
        )

    days = [
        min(buyers) + timedelta(offset)
        for offset in range((max(buyers) - min(buyers)).days + 1)
    ]
    exact = [
        (day, len(buyers.get(day, ())), count_active(day, 7), count_active(day, 30))
        for day in days
    ]
    assert_estimates_close(
        queries.approx_rolling_active_customers(spark, tables), exact
    )


def test_line_value_quantile_rank_error_is_within_half_a_percent(spark, tables):
    totals_sql = "SELECT country, list(line_total ORDER BY line_total) FROM staged_lines WHERE is_valid_sale GROUP BY 1"
    totals = dict(sql_rows(tables, totals_sql))
    estimated = queries.approx_line_value_quantiles(spark, tables).collect()
    assert sorted(row.country for row in estimated) == sorted(totals)
    for country, count, *quantiles, max_value in estimated:
        assert (count, max_value) == (len(totals[country]), totals[country][-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(totals[country], value) + 1
            max_rank = bisect_right(totals[country], value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, tables
):
    unpivot_sql = "UNPIVOT invoice_export ON customer_id, stock_code, country"
    counts = sql_rows(
        tables, f"SELECT name, value, count(*) FROM ({unpivot_sql}) GROUP BY ALL"
    )
    exact = {(name, value): count for name, value, count in counts}
    ((total,),) = sql_rows(tables, "SELECT count(*) FROM invoice_export")
    estimated = {
        (name, value): count
        for name, value, count in queries.approx_frequent_values(
            spark, tables
        ).collect()
    }

    assert {
        key for key, count in exact.items() if count >= 0.005 * total
    } <= estimated.keys()
    assert all(
        exact[key] >= 0.004 * total and abs(count - exact[key]) <= 0.001 * total
        for key, count in estimated.items()
    )
