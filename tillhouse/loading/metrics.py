"""Data quality metrics for the load rules applied to an export."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from tillhouse import schemas
from tillhouse.functions.columns import only_if, sum_or_zero
from tillhouse.functions.dates import utc_now
from tillhouse.functions.money import divide_to_cents, total_or_zero
from tillhouse.functions.text import SHOP_DATE_FORMATS
from tillhouse.loading import rules
from tillhouse.operators.merge import get_key_high_water_mark
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.inputs import literal_frame


@dataclass(frozen=True)
class Tally:
    """Row counts for a load: the total extracted and the number removed by each rule."""

    extracted: int
    removed: Mapping[rules.Rule, int]

    @classmethod
    def from_counts(cls, counts: Mapping[str, int | None]) -> "Tally":
        """Create a ``Tally`` from the results of ``build_metric_aggregates``."""
        return cls(
            counts.get("extracted") or 0,
            {rule: counts.get(rule.name) or 0 for rule in rules.RULES},
        )

    @property
    def quarantined(self) -> int:
        return sum(self.removed[rule] for rule in rules.QUARANTINE_RULES)

    @property
    def loaded(self) -> int:
        return self.extracted - sum(self.removed.values())


def build_metric_aggregates() -> list[Column]:
    """Build aggregates over deduplicated, evaluated rows that count removals as if the rules ran sequentially.

    Rules ordered before deduplication count every copy of a row; later rules count it once.
    """
    copies = col("copies")
    failed_rule = col("rule_name")
    pre_dedup_rules = rules.RULES[: rules.RULES.index(rules.EXACT_DUPLICATE)]

    def count_removed(rule: rules.Rule) -> Column:
        if rule is rules.EXACT_DUPLICATE:
            return when(
                failed_rule.isin([prior_rule.name for prior_rule in pre_dedup_rules]), 0
            ).otherwise(copies - 1)
        return when(failed_rule == rule.name, copies if rule in pre_dedup_rules else 1)

    return [
        F.sum(copies).alias("extracted"),
        *(F.sum(count_removed(rule)).alias(rule.name) for rule in rules.RULES),
    ]


def compute_export_metrics(
    export: DataFrame, date_forms: Sequence[str] = SHOP_DATE_FORMATS
) -> Tally:
    """Compute the export's load metrics without loading it."""
    evaluated = rules.evaluate_rules(rules.deduplicate_export(export), date_forms)
    return Tally.from_counts(evaluated.agg(*build_metric_aggregates()).first().asDict())


def record_metrics(warehouse: Warehouse, batch_id: str, tally: Tally) -> DataFrame:
    """Append a metrics row for each rule that removed at least one row, and return the appended rows."""
    triggered_rules = [rule for rule in rules.RULES if tally.removed[rule]]
    now = utc_now()
    input_count = tally.extracted
    metric_rows = []
    for metric_id, rule in enumerate(
        triggered_rules,
        start=get_key_high_water_mark("metric_id", warehouse.metrics) + 1,
    ):
        removed_count = tally.removed[rule]
        quarantined_count, dropped_count = (
            (removed_count, 0) if rule.quarantines else (0, removed_count)
        )
        counts = (
            input_count,
            input_count - removed_count,
            quarantined_count,
            dropped_count,
        )
        metric_rows.append(
            (metric_id, batch_id, rule.name, rule.category, *counts, now, rule.reason)
        )
        input_count -= removed_count
    return warehouse.metrics.append(
        literal_frame(warehouse.spark, schemas.DQ_METRICS, metric_rows)
    )


def run_summary(export: DataFrame) -> DataFrame:
    """Summarize a full load of the export in one row: row counts by outcome, flag counts and valid revenue."""
    is_loaded = isnull("rule_name")
    flags = {
        "valid_sales": "is_valid_sale",
        "cancellations": "is_cancellation",
        "adjustments": "is_adjustment",
        "guest_purchases": "is_guest_purchase",
        "return_lines": "is_return",
    }
    counts = rules.standardize(
        rules.evaluate_rules(rules.deduplicate_export(export))
    ).agg(
        sum_or_zero("copies").alias("rows_extracted"),
        count_if(is_loaded).alias("rows_loaded"),
        sum_or_zero(only_if(rules.is_quarantined(), "copies")).alias(
            "rows_quarantined"
        ),
        *(count_if(is_loaded & col(flag)).alias(name) for name, flag in flags.items()),
        total_or_zero(only_if(is_loaded & col("is_valid_sale"), "line_total")).alias(
            "valid_revenue"
        ),
    )
    rows_extracted = col("rows_extracted")
    rows_loaded = col("rows_loaded")
    return counts.select(
        rows_extracted,
        rows_loaded,
        "rows_quarantined",
        (rows_extracted - rows_loaded - col("rows_quarantined")).alias("rows_dropped"),
        when(
            rows_extracted > 0,
            divide_to_cents(rows_loaded * 100, rows_extracted, "decimal(5,2)"),
        ).alias("retention_pct"),
        *flags,
        "valid_revenue",
    )
