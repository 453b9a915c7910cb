"""Test analytics on a small synthetic sales dataset against hand-calculated results."""

from collections import Counter
from datetime import date

import pytest

from tests.helpers import row_multiset, customer_row, fact_row, create_dataframe
from tillhouse.analytics.cube import revenue_cube
from tillhouse.analytics.customers import cohort_retention, rfm_scores
from tillhouse.analytics.sales import category_growth
from tillhouse.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_LINES

JANUARY = date(2010, 1, 1)
FEBRUARY = date(2010, 2, 1)
NEXT_JANUARY = date(2011, 1, 1)


@pytest.fixture
def fact(spark):
    sales = [
        fact_row(1, "2010-01-05", 10, customer_key=2, invoice_no="first"),
        fact_row(2, "2010-01-05", 5, customer_key=2, invoice_no="first", product_key=2),
        fact_row(3, "2010-01-20", 20, customer_key=3),
        fact_row(4, "2010-02-10", 60, customer_key=4),
        fact_row(5, "2011-01-07", 15, customer_key=2),
        fact_row(6, "2011-01-08", -15, customer_key=3),
    ]
    return create_dataframe(spark, FACT_LINES, sales)


@pytest.fixture
def customers(spark):
    countries = {2: "Norland", 3: None, 4: "Norland"}
    return create_dataframe(
        spark,
        DIM_CUSTOMER,
        [customer_row(key, key, country=country) for key, country in countries.items()],
    )


@pytest.fixture
def products(spark):
    return create_dataframe(
        spark,
        DIM_PRODUCT,
        [
            {"product_key": 1, "stock_code": "AB1"},
            {"product_key": 2, "stock_code": "CD1"},
        ],
    )


def test_rfm_assigns_quintile_scores_and_segments(fact, customers):
    assert row_multiset(rfm_scores(fact, customers)) == Counter(
        [
            (2, date(2011, 1, 7), 2, 30, 4, 4, 2, "Loyal"),
            (3, date(2010, 1, 20), 1, 20, 1, 1, 1, "Lost"),
            (4, date(2010, 2, 10), 1, 60, 2, 1, 4, "At Risk"),
        ]
    )


def test_january_cohort_retains_half_after_twelve_months(fact, customers):
    assert row_multiset(cohort_retention(fact, customers)) == Counter(
        [
            (JANUARY, 0, 2, 2, 1.0, 35),
            (JANUARY, 12, 2, 1, 0.5, 15),
            (FEBRUARY, 0, 1, 1, 1.0, 60),
        ]
    )


def test_growth_compares_calendar_months_and_resets_year_to_date(fact, products):
    assert row_multiset(category_growth(fact, products)) == Counter(
        [
            ("AB", JANUARY, 30, None, None, None, None, 30),
            ("AB", FEBRUARY, 60, 30, None, 2.0, None, 90),
            ("AB", NEXT_JANUARY, 15, None, 30, None, 0.5, 15),
            ("CD", JANUARY, 5, None, None, None, None, 5),
        ]
    )


def test_cube_subtotals_count_multi_category_invoice_once(fact, products, customers):
    cells = {
        tuple(row[:3]): tuple(row[3:])
        for row in revenue_cube(fact, products, customers).collect()
    }
    assert len(cells) == 1 + 3 + 2 + 2 + 4 + 4 + 3 + 5
    assert cells[None, None, None] == (4, 3, 110, 110)
    assert cells[JANUARY, "Norland", None] == (1, 1, 15, 15)
    assert (cells[JANUARY, "Norland", "AB"], cells[JANUARY, "Norland", "CD"]) == (
        (1, 1, 10, 10),
        (1, 1, 5, 5),
    )
    assert (cells[None, "Unknown", None], cells[None, "Norland", "AB"]) == (
        (1, 1, 20, 20),
        (3, 2, 85, 85),
    )
