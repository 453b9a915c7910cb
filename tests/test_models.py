"""Tests for model performance against simple baselines on held-out data, and for post-cutoff data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.helpers import (
    row_multiset,
    connect_duckdb,
    create_dataframe,
    sql_rows,
    staged_row,
    values,
)
from tillhouse.models import anomalies, churn, queries, segments
from tillhouse.models.forecasts import forecast_demand
from tillhouse.schemas import STAGED_LINES
from tillhouse.sources.inputs import input_path, read_input

REGISTERED_SALES = "FROM fact_lines JOIN dim_customer USING (customer_key) WHERE is_valid_sale AND NOT is_guest"


def collect_columns(df, *columns):
    return np.array(df.select(*columns).collect(), dtype=float).T


def area_under_roc(scores, labels):
    pairwise_diffs = scores[labels == 1, None] - scores[None, labels == 0]
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_segments_are_compact_and_reproducible_from_saved_model(
    warehouse, large_tables
):
    segments_df = segments.segment_customers(
        warehouse.adopt(large_tables, "fact_lines", "dim_customer"), date(2011, 3, 1)
    )
    *features, clusters = collect_columns(segments_df, *segments.FEATURES, "cluster")
    points = np.log1p(np.maximum(np.array(features).T, 0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    assert set(clusters) == set(range(8))
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(points)), clusters.astype(int)].sum()
        <= 0.3 * (points**2).sum()
    )
    assert row_multiset(
        segments.assign_segments(
            segments_df.drop("cluster"), warehouse.table("segment_model").read()
        )
    ) == row_multiset(segments_df)


def test_churn_model_beats_recency_baseline_and_reports_auc(warehouse, large_tables):
    scored_df = churn.predict_churn(
        warehouse.adopt(large_tables, "fact_lines", "dim_customer"), date(2010, 12, 1)
    )
    probability, recency, churned = collect_columns(
        scored_df, "churn_probability", "recency_days", "churned"
    )

    assert area_under_roc(probability, churned) > area_under_roc(recency, churned)
    assert abs(probability.mean() - churned.mean()) < 0.2
    (metrics,) = warehouse.table("churn_model_quality").read().collect()
    assert metrics.model_auc == pytest.approx(
        area_under_roc(probability, churned), abs=0.001
    )
    assert metrics.recency_auc == pytest.approx(
        area_under_roc(recency, churned), abs=0.001
    )


def test_revenue_forecast_beats_trailing_mean_baseline(spark, large_tables):
    forecast_df = queries.daily_revenue_forecast(spark, large_tables)
    actual, predicted, lower, upper = collect_columns(
        forecast_df, *forecast_df.columns[1:]
    )
    trailing_filter = "is_valid_sale AND invoice_timestamp >= '2011-01-02' AND invoice_timestamp < '2011-01-30'"
    ((trailing_mean,),) = sql_rows(
        large_tables,
        f"SELECT sum(line_total) / 28 FROM fact_lines WHERE {trailing_filter}",
    )

    assert values(forecast_df, "date_value") == [
        date(2011, 1, 30) + timedelta(offset) for offset in range(30)
    ]
    assert np.abs(predicted - actual).mean() < np.abs(trailing_mean - actual).mean()
    assert np.all((0 <= lower) & (lower <= predicted) & (predicted <= upper))
    assert ((lower <= actual) & (actual <= upper)).mean() >= 0.65


@pytest.mark.parametrize(
    ("products", "relative_error"), [(None, 1.0), (500, 1.0), (50, 1.05), (5, 1.05)]
)
def test_demand_forecast_error_is_within_tolerance_of_naive_baseline(
    spark, large_tables, products, relative_error
):
    fact_df = read_input(spark, large_tables, "fact_lines")
    if products:
        # Hash products into fewer keys to simulate the per-product sales volume of a much larger retailer.
        fact_df = fact_df.withColumn(
            "product_key", pmod(F.hash("product_key"), lit(products))
        )
    forecast_df = forecast_demand(fact_df, queries.DEMAND_CUTOFF)
    previous, predicted, actual = collect_columns(
        forecast_df, "previous_units", "forecast_units", "actual_units"
    )
    assert np.all(predicted >= 0)
    assert (
        np.abs(predicted - actual).sum()
        < relative_error * np.abs(previous - actual).sum()
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, large_tables
):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    purchases_sql = f"SELECT customer_key, product_key, invoice_timestamp < '2010-12-01' {REGISTERED_SALES}"
    for customer, product, is_before_cutoff in sql_rows(large_tables, purchases_sql):
        (train_purchases if is_before_cutoff else holdout_purchases)[customer].add(
            product
        )
    for row in sorted(queries.product_recommendations(spark, large_tables).collect()):
        recommendations[row.customer_key].append(row)
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommendations.keys() == train_purchases.keys()
    hits_over_baseline = 0
    for customer, rows in recommendations.items():
        _, ranks, products, scores = zip(*rows, strict=True)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert (
            len(
                {product for product in products if product in buyer_counts}
                - train_purchases[customer]
            )
            == 10
        )
        baseline = [
            product
            for product in best_sellers
            if product not in train_purchases[customer]
        ][:10]
        hits_over_baseline += len(holdout_purchases[customer] & set(products)) - len(
            holdout_purchases[customer] & set(baseline)
        )
    assert hits_over_baseline > 0


def test_anomaly_model_flags_injected_errors_and_few_other_lines(
    spark, warehouse, sample_tables
):
    warehouse.adopt(sample_tables, "fact_lines", "dim_product", "staged_lines")
    median_price_sql = "SELECT stock_code, median(unit_price) FROM fact_lines JOIN dim_product USING (product_key) GROUP BY 1"
    stock_code, median_price = sql_rows(
        sample_tables, f"{median_price_sql} ORDER BY count(*) DESC"
    )[1]
    # Each synthetic line has one anomalous feature and uses that feature's name as its invoice number.
    injected_lines = [
        staged_row("price", "2011-03-01 12:00", 2, median_price * 100),
        staged_row("quantity", "2011-03-01 12:00", 900_000, median_price),
        staged_row("time", "2011-03-06 03:00", 2, median_price),
    ]
    warehouse.staging.append(
        create_dataframe(
            spark,
            STAGED_LINES,
            [line | {"stock_code": stock_code} for line in injected_lines],
        )
    )
    scored_df = anomalies.detect_anomalies(warehouse)

    flagged_df = scored_df.filter("is_anomaly")
    assert values(flagged_df.filter("invoice_no = main_factor"), "invoice_no") == [
        "price",
        "quantity",
        "time",
    ]
    assert flagged_df.count() < 0.05 * scored_df.count()
    assert scored_df.count() == warehouse.staging.read().count()


@pytest.mark.parametrize(
    ("query", "cutoff", "outcome"),
    [
        (queries.churn_prediction, queries.CUSTOMER_CUTOFF, ["churned"]),
        (queries.product_recommendations, queries.CUSTOMER_CUTOFF, []),
        (queries.daily_revenue_forecast, queries.REVENUE_CUTOFF, ["actual_revenue"]),
        (queries.product_demand_forecast, queries.DEMAND_CUTOFF, ["actual_units"]),
    ],
)
def test_rows_on_or_after_cutoff_do_not_leak_into_model(
    spark, sample_tables, tmp_path, query, cutoff, outcome
):
    with connect_duckdb(sample_tables) as connection:
        history = connection.sql(
            f"FROM fact_lines WHERE invoice_timestamp < '{cutoff}'"
        )
        history.write_parquet(input_path(tmp_path, "fact_lines"))
        connection.sql("FROM dim_customer").write_parquet(
            input_path(tmp_path, "dim_customer")
        )
    full_result, truncated_result = (
        sorted(query(spark, input_dir).drop(*outcome).collect())
        for input_dir in (sample_tables, tmp_path)
    )
    assert [row[0] for row in full_result] == [row[0] for row in truncated_result]
    assert np.allclose(
        [row[1:] for row in full_result],
        [row[1:] for row in truncated_result],
        rtol=1e-9,
    )
