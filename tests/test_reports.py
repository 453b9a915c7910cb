"""Tests for report edge cases that sample data rarely covers, and for data quality rule suggestions."""

from collections import Counter, defaultdict
from itertools import permutations, product

from tests.helpers import (
    row_multiset,
    customer_row,
    export_row,
    fact_row,
    create_dataframe,
    get_physical_plan,
    values,
)
from tillhouse.analytics.sales import latest_lines
from tillhouse.quality import configured, suggestion
from tillhouse.quality.outliers import price_outliers
from tillhouse.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_LINES, INVOICE_EXPORT
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import materialize


def test_latest_lines_skips_many_newer_orphan_rows(spark):
    orphan_rows = [
        fact_row(key, "2011-01-01", product_key=99) for key in range(100, 400)
    ]
    fact_df = create_dataframe(
        spark,
        FACT_LINES,
        [fact_row(key, "2010-01-01") for key in range(12)] + orphan_rows,
    )
    products_df = create_dataframe(spark, DIM_PRODUCT, [{"product_key": 1}])
    latest_df = latest_lines(
        fact_df,
        products_df,
        create_dataframe(spark, DIM_CUSTOMER, [customer_row(2, 7)]),
    )
    assert values(latest_df, "sales_key") == list(range(2, 12))


def test_price_at_exactly_three_standard_deviations_is_not_an_outlier(spark):
    prices_by_product = {
        1: ["0.70", "1.30"] + ["1.00"] * 17,
        2: ["0.70", "1.30"] + ["1.00"] * 18,
    }
    rows = [
        fact_row(0, "2010-01-01", 1, price, product_key=key)
        for key, prices in prices_by_product.items()
        for price in prices
    ]
    assert values(
        price_outliers(create_dataframe(spark, FACT_LINES, rows)), "product_key"
    ) == [2, 2]


def test_suggested_rule_violation_counts_match_configured_checks(spark, sample_tables):
    export_df = read_input(spark, sample_tables, "invoice_export")
    rules_df = materialize(suggestion.suggest_rules(export_df))
    check_results_df = configured.check_rules(rules_df, export_df).filter("is_usable")

    configurable_df = rules_df.filter("check_kind NOT IN ('format', 'depends_on')")
    assert row_multiset(check_results_df, "rule_id", "violations") == row_multiset(
        configurable_df, "rule_id", "violations"
    )
    rule_ids = set(values(rules_df, "rule_id"))
    assert {
        "invoice_no:required",
        "unit_price:maximum",
        "invoice_date:format",
    } < rule_ids
    assert "customer_id:required" not in rule_ids


def test_suggests_functional_dependencies_that_hold_for_95_percent_of_rows(
    spark, small_tables
):
    export_df = read_input(spark, small_tables, "invoice_export")
    rows, expected = export_df.collect(), Counter()
    for determinant, dependent in permutations(export_df.columns, 2):
        counts_by_group, overall_counts = defaultdict(Counter), Counter()
        for row in (
            row for row in rows if None not in (row[determinant], row[dependent])
        ):
            counts_by_group[row[determinant].strip().upper()][
                row[dependent].strip().upper()
            ] += 1
            overall_counts[row[dependent].strip().upper()] += 1
        num_checked, num_valid = (
            sum(agg(counts.values()) for counts in counts_by_group.values())
            for agg in (sum, max)
        )
        beats_baseline = (
            2 * (num_checked - num_valid) / (num_checked - len(counts_by_group))
            < 1 - max(overall_counts.values()) / num_checked
        )
        if beats_baseline and num_valid >= 0.95 * num_checked:
            expected[determinant, dependent, num_checked - num_valid] += 1

    dependencies_df = suggestion.suggest_rules(export_df).filter(
        "check_kind = 'depends_on'"
    )
    assert (
        expected
        and row_multiset(dependencies_df, "detail", "column_name", "violations")
        == expected
    )


def test_dependencies_are_detected_for_all_but_unique_or_constant_columns(spark):
    rows = [
        export_row(
            invoice_no=str(n),
            stock_code=f"AB{n % 35}",
            country=f"Land {n % 5}",
            quantity=str(n % 7),
        )
        for n in range(2000)
    ]
    dependencies_df = suggestion.suggest_rules(
        create_dataframe(spark, INVOICE_EXPORT, rows)
    ).filter("check_kind = 'depends_on'")
    assert row_multiset(dependencies_df, "detail", "column_name") == Counter(
        [("stock_code", "country"), ("stock_code", "quantity")]
    )


def test_value_pairs_are_not_counted_for_independent_columns(spark):
    rows = [
        dict(zip(INVOICE_EXPORT, row_values, strict=True))
        for row_values in product("0123", repeat=8)
    ]
    rules_df = suggestion.suggest_rules(create_dataframe(spark, INVOICE_EXPORT, rows))
    assert "inline" not in get_physical_plan(rules_df)
    assert set(values(rules_df, "check_kind")) == {
        "required",
        "minimum",
        "maximum",
        "max_length",
        "format",
    }


def test_dependency_confidence_threshold_is_inclusive(spark):
    rows = [
        export_row(stock_code=f"AB{n % 10}", country=f"Land {n % 10 + (n < 10)}")
        for n in range(200)
    ]
    rules_df = suggestion.suggest_rules(create_dataframe(spark, INVOICE_EXPORT, rows))
    assert values(
        rules_df.filter("rule_id = 'country:depends_on:stock_code'"), "violations"
    ) == [10]
