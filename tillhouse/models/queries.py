"""Model entry points. They read input tables from a data directory and write to a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import anomalies, churn, forecasts, recommendations, segments
from tillhouse.sources.catalog import create_scratch_warehouse

SEGMENTS_AS_OF = date(2011, 3, 1)
CUSTOMER_CUTOFF = date(2010, 12, 1)
REVENUE_CUTOFF = date(2011, 1, 30)
DEMAND_CUTOFF = date(2011, 2, 1)


def customer_kmeans_segments(
    spark: SparkSession, data_dir: str, as_of: date = SEGMENTS_AS_OF
) -> DataFrame:
    """Cluster registered customers into eight behavioural segments by recency, frequency and monetary value."""
    return segments.segment_customers(
        create_scratch_warehouse(spark).adopt(data_dir, "fact_lines", "dim_customer"),
        as_of,
    )


def churn_feature_table(
    spark: SparkSession, data_dir: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Store each customer's purchase features as of a cutoff, with their churn label."""
    return churn.store_churn_features(
        create_scratch_warehouse(spark).adopt(data_dir, "fact_lines", "dim_customer"),
        cutoff,
    )


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Predict which registered customers churn in the 90 days from a cutoff, and include the actual labels."""
    scored = churn.predict_churn(
        create_scratch_warehouse(spark).adopt(data_dir, "fact_lines", "dim_customer"),
        cutoff,
    )
    return scored.select("customer_key", "recency_days", "churn_probability", "churned")


def daily_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = REVENUE_CUTOFF,
    horizon_days: int = 30,
) -> DataFrame:
    """Store a daily revenue forecast starting at a cutoff, with actuals."""
    warehouse = create_scratch_warehouse(spark).adopt(data_dir, "fact_lines")
    return forecasts.store_revenue_forecast(warehouse, cutoff, horizon_days)


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEMAND_CUTOFF
) -> DataFrame:
    """Store a four-week forecast of units per product starting at a cutoff, with actuals."""
    return forecasts.store_demand_forecast(
        create_scratch_warehouse(spark).adopt(data_dir, "fact_lines"), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Store ten recommendations per registered customer, excluding products they purchased before a cutoff."""
    warehouse = create_scratch_warehouse(spark).adopt(
        data_dir, "fact_lines", "dim_customer"
    )
    return recommendations.store_recommendations(warehouse, cutoff)


def line_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the anomaly model on the fact table and score every staged line."""
    warehouse = create_scratch_warehouse(spark).adopt(
        data_dir, "fact_lines", "dim_product", "staged_lines"
    )
    return anomalies.detect_anomalies(warehouse)
