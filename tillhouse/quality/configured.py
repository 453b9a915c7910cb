"""User-configured data quality rules, read from a table and evaluated against the export in a single scan."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, count_if, inline, length, lit, struct

from tillhouse.functions.text import is_blank, read_number
from tillhouse.sources.inputs import empty_frame

_REPORT_COLUMNS = {
    "rule_id": "string",
    "rule_action": "string",
    "is_usable": "boolean",
    "violations": "bigint",
}


def check_rules(rules: DataFrame, export: DataFrame) -> DataFrame:
    """Count each rule's violations over all rows. A rule that can't be evaluated is reported as unusable.

    The rules are hand-written configuration, so they are collected to the driver and compiled into
    a single aggregation. Only the partial counts are shuffled.
    """
    rule_results = [
        _build_rule_result(rule, _build_violation_condition(rule, export.columns))
        for rule in rules.collect()
    ]
    if not rule_results:
        return empty_frame(export.sparkSession, _REPORT_COLUMNS)
    return export.agg(array(*rule_results).alias("reports")).select(inline("reports"))


def _build_violation_condition(rule: Row, columns: list[str]) -> Column | None:
    if rule.column_name not in columns:
        return None
    value = col(rule.column_name)
    if rule.check_kind == "required":
        return value.isNull() | is_blank(value)
    if rule.threshold is None:
        return None
    match rule.check_kind:
        case "minimum":
            return read_number(value) < rule.threshold
        case "maximum":
            return read_number(value) > rule.threshold
        case "max_length":
            return length(value) > rule.threshold
    return None


def _build_rule_result(rule: Row, violation_condition: Column | None) -> Column:
    is_usable = violation_condition is not None
    return struct(
        lit(rule.rule_id).alias("rule_id"),
        lit(rule.rule_action).alias("rule_action"),
        lit(is_usable).alias("is_usable"),
        (
            count_if(violation_condition) if is_usable else lit(None).cast("bigint")
        ).alias("violations"),
    )
