"""RFM scoring, cohort retention and ABC analysis for registered customers.

Customer count grows with the data, so customer rows are never sorted in a single partition or collected to the driver.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    months_between,
    unix_date,
    when,
)

from tillhouse.functions.dates import to_day, truncate_to_month
from tillhouse.functions.money import TOTAL_TYPE, safe_divide, total
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.running import (
    assign_range_chunks,
    add_running_aggregates,
    summed,
)
from tillhouse.sources.scratch import materialize
from tillhouse.star.views import filter_registered_customers, valid_sales

# Minimum total RFM score for each segment.
RFM_SEGMENTS = {"Champions": 13, "Loyal": 10, "Potential": 8, "At Risk": 5, "Lost": 3}

# Exclusive upper bound, per class, on the cumulative revenue percentage of all higher-ranked customers.
ABC_CLASSES = {"A": 80, "B": 95}


def rfm_scores(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5, and assign a segment from the total score.

    A score is one plus the number of quintile boundaries that the value exceeds, so ties get the same
    score. Only computing the twelve boundaries requires a sort; scoring is a row-level expression.
    """
    metrics_df = (
        valid_sales(fact)
        .groupBy("customer_key")
        .agg(
            to_day(F.max("invoice_timestamp")).alias("last_purchase_day"),
            count_distinct("invoice_no").alias("frequency"),
            total("line_total").alias("monetary_value"),
        )
    )
    metrics_df = materialize(filter_registered_customers(metrics_df, customers))
    measures = {
        "r_score": unix_date("last_purchase_day").cast(TOTAL_TYPE),
        "f_score": col("frequency").cast(TOTAL_TYPE),
        "m_score": col("monetary_value"),
    }
    probabilities = {
        f"fifth_{quintile}": Fraction(quintile, 5) for quintile in range(1, 5)
    }
    unpivoted_df = metrics_df.withColumns(measures).unpivot(
        [], list(measures), "score", "value"
    )
    quintiles_df = exact_quantiles(
        unpivoted_df, ["score"], "value", probabilities
    ).select("score", *probabilities)
    boundaries = {name: cutoffs for name, *cutoffs in quintiles_df.collect()}

    def compute_score(name: str) -> Column:
        return sum(
            (
                (measures[name] > boundary).cast("int")
                for boundary in boundaries.get(name, ())
            ),
            lit(1),
        )

    total_score = col("r_score") + col("f_score") + col("m_score")
    segment = coalesce(
        *(
            when(total_score >= min_score, name)
            for name, min_score in RFM_SEGMENTS.items()
        )
    )
    return metrics_df.withColumns(
        {name: compute_score(name) for name in measures}
    ).withColumn("segment", segment)


def cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    customer_months_df = (
        valid_sales(fact)
        .groupBy("customer_key", truncate_to_month("invoice_timestamp").alias("month"))
        .agg(F.sum("line_total").alias("revenue"))
    )
    cohort_activity_df = (
        filter_registered_customers(customer_months_df, customers)
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_key"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
    )
    # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity_df.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        "revenue",
    )


def revenue_concentration(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank registered customers by revenue, with cumulative revenue, cumulative share and ABC class."""
    revenue_df = (
        valid_sales(fact)
        .groupBy("customer_key")
        .agg(total("line_total").alias("revenue"))
    )
    sort_cols = ["negated_revenue", "customer_key"]
    chunked_df = assign_range_chunks(
        filter_registered_customers(revenue_df, customers).withColumn(
            sort_cols[0], -col("revenue")
        ),
        sort_cols,
    )
    revenue_sum = summed(col("revenue"))
    ranked_df = add_running_aggregates(
        chunked_df,
        [],
        sort_cols,
        before={"ahead": summed(lit(1)), "revenue_ahead": revenue_sum},
        overall={"whole": revenue_sum},
    )
    cumulative_revenue = (col("revenue_ahead") + col("revenue")).cast(TOTAL_TYPE)
    class_exprs = (
        when(col("revenue_ahead") * 100 < col("whole") * cutoff_pct, name)
        for name, cutoff_pct in ABC_CLASSES.items()
    )
    return ranked_df.select(
        "customer_key",
        "revenue",
        (col("ahead") + 1).alias("revenue_rank"),
        cumulative_revenue.alias("cumulative_revenue"),
        safe_divide(cumulative_revenue, "whole").alias("cumulative_share"),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
    )
