"""Registry of the reports and model jobs that can be run on a warehouse by name."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.analytics import (
    baskets,
    cube,
    customers,
    products,
    reversals,
    sales,
    sketches,
)
from tillhouse.functions.dates import utc_now
from tillhouse.loading import metrics
from tillhouse.marts import dashboards, refresh
from tillhouse.models import anomalies, churn, forecasts, recommendations, segments
from tillhouse.quality import (
    audit,
    configured,
    integrity,
    monitoring,
    outliers,
    profiling,
    suggestion,
)
from tillhouse.sources.cache import get_or_compute
from tillhouse.sources.catalog import Warehouse
from tillhouse.star import history, maintenance


class Report(NamedTuple):
    """A function of some of the warehouse's tables and, if ``is_dated``, of the day it is run for."""

    compute: Callable[..., DataFrame]
    inputs: Sequence[str]
    is_dated: bool = False


_EXPORT = ["invoice_export"]
_STAGING = ["staged_lines"]
_FACT = ["fact_lines"]
_WITH_PRODUCTS = [*_FACT, "dim_product"]
_WITH_CUSTOMERS = [*_FACT, "dim_customer"]
_STAR_TABLES = [*_FACT, "dim_product", "dim_customer"]

REPORTS = {
    # Dashboards, read from the published marts.
    "top_products_ranked": Report(
        dashboards.best_products, [refresh.TOP_PRODUCTS.name]
    ),
    "top_countries": Report(dashboards.best_countries, [refresh.COUNTRIES.name]),
    "customer_tier_rollup": Report(dashboards.tier_rollup, [refresh.SEGMENTS.name]),
    # Raw export.
    "load_run_summary": Report(metrics.run_summary, _EXPORT),
    "configured_rule_check": Report(
        configured.check_rules, ["quality_rules", *_EXPORT]
    ),
    "export_column_profile": Report(profiling.column_profile, _EXPORT),
    "export_format_patterns": Report(profiling.format_patterns, _EXPORT),
    "dq_rule_suggestion": Report(suggestion.suggest_rules, _EXPORT),
    "approx_frequent_values": Report(sketches.frequent_values, _EXPORT),
    # Load monitoring.
    "recent_batches": Report(monitoring.latest_runs, ["batch_log"]),
    "dq_metrics_recent": Report(
        monitoring.recent_metrics, ["dq_metrics"], is_dated=True
    ),
    "dq_metrics_by_category": Report(monitoring.metrics_by_category, ["dq_metrics"]),
    "dq_failure_rate_alerts": Report(monitoring.failure_rate_alerts, ["dq_metrics"]),
    "quarantine_by_reason": Report(monitoring.quarantine_reasons, ["dq_quarantine"]),
    "batch_lineage_reconciliation": Report(
        monitoring.lineage_problems, ["batch_log", *_STAGING, *_FACT, "dq_quarantine"]
    ),
    "load_freshness_by_day": Report(monitoring.freshness_by_day, _STAGING),
    # Integrity.
    "warehouse_health_check": Report(integrity.health_check, _STAGING + _STAR_TABLES),
    "duplicate_check_report": Report(
        integrity.duplicate_summary, _STAGING + _STAR_TABLES
    ),
    "staging_duplicate_groups": Report(integrity.duplicate_groups, _STAGING),
    "largest_duplicate_groups": Report(integrity.largest_duplicate_groups, _STAGING),
    "fact_load_reconciliation": Report(integrity.staging_to_fact, _STAGING),
    "dimension_audit": Report(
        audit.audit_dimensions, ["dim_date", "dim_product", "dim_customer", *_FACT]
    ),
    "fact_orphan_keys": Report(integrity.orphan_keys, _STAR_TABLES),
    "fact_sanity_totals": Report(integrity.control_totals, _FACT),
    "fact_partition_inventory": Report(maintenance.partition_inventory, _FACT),
    "placeholder_customers": Report(integrity.placeholder_exposure, _WITH_CUSTOMERS),
    "customer_statistics_drift": Report(integrity.statistics_drift, _WITH_CUSTOMERS),
    # Outliers.
    "price_outliers_zscore": Report(outliers.price_outliers, _FACT),
    "quantity_outliers_iqr": Report(outliers.quantity_outliers, _STAGING),
    "daily_revenue_anomalies": Report(outliers.revenue_anomalies, _FACT),
    # Sales.
    "monthly_distribution": Report(sales.monthly_spread, _FACT),
    "latest_lines_star_join": Report(sales.latest_lines, _STAR_TABLES),
    "invoice_totals": Report(sales.invoices, _FACT),
    "revenue_by_month_country_category": Report(cube.revenue_cube, _STAR_TABLES),
    "top_products_by_country": Report(sales.best_products_per_country, _STAR_TABLES),
    "category_monthly_growth": Report(sales.category_growth, _WITH_PRODUCTS),
    "cancellation_matching": Report(reversals.match_cancellations, _WITH_CUSTOMERS),
    "approx_monthly_uniques": Report(sketches.uniques_per_period, _FACT),
    "approx_line_value_quantiles": Report(sketches.line_value_quantiles, _STAGING),
    # Customers.
    "customer_rfm_scores": Report(customers.rfm_scores, _WITH_CUSTOMERS),
    "customer_cohort_retention": Report(customers.cohort_retention, _WITH_CUSTOMERS),
    "customer_revenue_concentration": Report(
        customers.revenue_concentration, _WITH_CUSTOMERS
    ),
    "customer_change_history": Report(history.change_history, ["customer_edits"]),
    "approx_rolling_active_customers": Report(sketches.rolling_active_customers, _FACT),
    # Products.
    "product_return_rates": Report(products.return_rates, _WITH_PRODUCTS),
    "product_code_families": Report(products.code_families, _STAGING),
    "product_pair_affinity": Report(baskets.pair_affinity, _WITH_PRODUCTS),
    "frequent_product_sets": Report(baskets.product_sets, _WITH_PRODUCTS),
}

# Each job takes the warehouse and the run date, and persists its model or result.
MODELS: dict[str, Callable[[Warehouse, date], DataFrame]] = {
    "segments": segments.segment_customers,
    "churn": churn.predict_churn,
    "revenue": forecasts.store_revenue_forecast,
    "demand": forecasts.store_demand_forecast,
    "recommendations": recommendations.store_recommendations,
    "anomalies": anomalies.detect_anomalies,
}


def run_report(
    warehouse: Warehouse, name: str, as_of: date | None = None, use_cache: bool = False
) -> DataFrame:
    """The named report on the warehouse's current tables. ``as_of`` defaults to today.

    With ``reuse`` the result is stored, and served again until one of its tables changes.
    """
    report = REPORTS[name]
    run_date = as_of or utc_now().date()

    def compute(*tables: DataFrame) -> DataFrame:
        return (
            report.compute(*tables, run_date)
            if report.is_dated
            else report.compute(*tables)
        )

    if use_cache:
        return get_or_compute(
            warehouse,
            f"{name}_{run_date}" if report.is_dated else name,
            compute,
            report.inputs,
        )
    return compute(*warehouse.read(*report.inputs))
