"""Churn prediction for registered customers. Churn means no purchases in the 90 days after a cutoff."""

import logging
import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, datediff, exp, lit

from tillhouse.functions.columns import log_scale, only_if
from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.money import total
from tillhouse.operators.aggregates import DistinctCount, summarize
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.inputs import literal_frame
from tillhouse.sources.scratch import materialize
from tillhouse.star.views import filter_registered_customers

log = logging.getLogger(__name__)

HORIZON = timedelta(days=90)
FEATURES = [
    "recency_days",
    "tenure_days",
    "order_count",
    "product_count",
    "revenue",
    "orders_last_90_days",
    "return_lines",
]

_INTERCEPT = "intercept"
_EVALUATION_COLUMNS = {
    "cutoff": "date",
    "customers": "bigint",
    "churned_share": "double",
    "mean_probability": "double",
    "brier_score": "double",
    "model_auc": "double",
    "recency_auc": "double",
}


def churn_features(fact: DataFrame, customers: DataFrame, cutoff: date) -> DataFrame:
    """Compute each registered customer's ``FEATURES`` before the cutoff and ``churned`` label after it."""
    timestamp = col("invoice_timestamp")
    is_sale = col("is_valid_sale")
    is_past = timestamp < timestamp_literal(cutoff)
    is_past_sale = is_sale & is_past
    features = summarize(
        fact.filter(timestamp < timestamp_literal(cutoff + HORIZON)),
        ["customer_key"],
        recency_days=datediff(lit(cutoff), F.max(only_if(is_past_sale, timestamp))),
        tenure_days=datediff(lit(cutoff), F.min(only_if(is_past_sale, timestamp))),
        order_count=DistinctCount(only_if(is_past_sale, "invoice_no")),
        product_count=DistinctCount(only_if(is_past_sale, "product_key")),
        revenue=total(only_if(is_past_sale, "line_total")),
        orders_last_90_days=DistinctCount(
            only_if(
                is_past_sale & (timestamp >= timestamp_literal(cutoff - HORIZON)),
                "invoice_no",
            )
        ),
        return_lines=count_if(col("is_return") & is_past),
        churned=count_if(is_sale & ~is_past) == 0,
    )
    return filter_registered_customers(
        features.dropna(subset="recency_days"), customers
    )


def store_churn_features(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Overwrite the ``churn_features`` table with the features at the cutoff, and return it."""
    features = churn_features(
        warehouse.fact.read(), warehouse.dim_customer.read(), cutoff
    )
    return warehouse.table("churn_features").replace(features)


def fit_churn(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on log-scaled features and return each feature's ``weight`` and the intercept.

    If either class is missing from the examples, fall back to an intercept-only model of the smoothed churn rate.
    """
    example_count, churned_count = examples.agg(count("*"), count_if("churned")).first()
    if 0 < churned_count < example_count:
        training = examples.select(
            array_to_vector(array(*map(log_scale, FEATURES))).alias("features"),
            col("churned").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(training)
        weights = {
            _INTERCEPT: model.intercept,
            **dict(zip(FEATURES, model.coefficients.toArray(), strict=True)),
        }
    else:
        weights = {
            _INTERCEPT: math.log(
                (churned_count + 1) / (example_count - churned_count + 1)
            )
        }
    # Round for reproducibility: the last digits depend on the order in which task gradients are summed.
    rows = [(name, round(float(weight), 6)) for name, weight in weights.items()]
    return literal_frame(
        examples.sparkSession, {"feature": "string", "weight": "double"}, rows
    )


def score_churn(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add each customer's ``churn_probability`` using a model from ``fit_churn``."""
    weights = dict(model.collect())
    terms = (log_scale(name) * weights[name] for name in FEATURES if name in weights)
    return features.withColumn(
        "churn_probability", 1 / (1 + exp(-sum(terms, lit(weights[_INTERCEPT]))))
    )


def predict_churn(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Score customers at the cutoff, storing ``churn_model`` and its holdout metrics in ``churn_model_quality``.

    The model is trained at a cutoff one horizon earlier, so all its labels are known by the scoring cutoff.
    This prevents data on or after the cutoff from leaking into the predictions.
    """
    fact = warehouse.fact.read()
    customers = warehouse.dim_customer.read()

    def train() -> DataFrame:
        examples = materialize(churn_features(fact, customers, cutoff - HORIZON))
        return warehouse.table("churn_model").replace(fit_churn(examples))

    model, features = run_concurrently(
        warehouse.spark, train, lambda: store_churn_features(warehouse, cutoff)
    )
    scored = score_churn(features, model)
    metrics = (cutoff, *_evaluate_scores(scored))
    log.info(
        "Churn model quality: %s", dict(zip(_EVALUATION_COLUMNS, metrics, strict=True))
    )
    warehouse.table("churn_model_quality").append(
        literal_frame(warehouse.spark, _EVALUATION_COLUMNS, [metrics])
    )
    return scored


def _evaluate_scores(scored: DataFrame) -> tuple:
    """Return the model's calibration metrics and ROC AUC, plus the AUC of a recency-only baseline."""
    label = col("churned").cast("double")
    probability = col("churn_probability")
    summary = scored.agg(
        count("*"), avg(label), avg(probability), avg((probability - label) ** 2)
    ).first()
    if summary[1] in (None, 0, 1):
        return *summary, None, None

    def area_under_roc(score_col: str) -> float:
        predictions = scored.select(
            col(score_col).cast("double").alias("rawPrediction"), label.alias("label")
        )
        return BinaryClassificationEvaluator().evaluate(predictions)

    auc_scores = run_concurrently(
        scored.sparkSession,
        lambda: area_under_roc("churn_probability"),
        lambda: area_under_roc("recency_days"),
    )
    return *summary, *auc_scores
