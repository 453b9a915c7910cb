"""Data quality rules that decide which export rows are dropped, quarantined, or standardized for staging.

This module only transforms DataFrames. Each row's result is held in a single column, ``rule_name``,
so adding a rule requires no extra scan or shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tillhouse.functions import text
from tillhouse.functions.columns import evaluate_once
from tillhouse.functions.money import AMOUNT_TYPE, PRICE_TYPE
from tillhouse.operators.aggregates import aggregate_high_cardinality
from tillhouse.schemas import EXPORT_FIELDS, EXPORT_HEADERS

UNKNOWN_PRODUCT = "UNKNOWN PRODUCT"
UNKNOWN_COUNTRY = "Unknown"


@dataclass(frozen=True)
class Rule:
    """A data quality rule that excludes rows from staging.

    ``broken`` is a SQL predicate over the output of ``parse_export`` that is true for failing rows.
    """

    code: str
    name: str
    verdict: str
    explanation: str
    broken: str | None
    quarantines: bool = False

    @property
    def category(self) -> str:
        return "anomaly_detection" if self.quarantines else "data_integrity"

    @property
    def reason(self) -> str:
        return f"{self.code}: {self.explanation}"


UNPARSEABLE_DATE = Rule(
    code="DQ004",
    name="remove_unparseable_dates",
    verdict="unreadable_date",
    explanation="the invoice date can't be read",
    broken="sold_at IS NULL",
)
# Wholesale orders can reach tens of thousands of units, so a large quantity alone is not an anomaly.
SUSPICIOUS_PRICE = Rule(
    code="AN001",
    name="quarantine_suspicious_unit_price",
    verdict="suspicious_price",
    explanation="price above 10000 on fewer than 100 units",
    broken="price > 10000 AND abs(units) < 100",
    quarantines=True,
)
ZERO_QUANTITY = Rule(
    code="AN002",
    name="quarantine_zero_quantity",
    verdict="zero_quantity",
    explanation="no units on the line",
    broken="units = 0",
    quarantines=True,
)
NEGATIVE_PRICE = Rule(
    code="AN003",
    name="quarantine_negative_unit_price",
    verdict="negative_price",
    explanation="price below zero",
    broken="price < 0",
    quarantines=True,
)
# This rule has no row-level predicate: it removes all but one of a row's ``copies``.
EXACT_DUPLICATE = Rule(
    code="DQ002",
    name="remove_exact_duplicates",
    verdict="duplicate",
    explanation="the row repeats another in every field",
    broken=None,
)
MISSING_CRITICAL = Rule(
    code="DQ003",
    name="remove_missing_critical",
    verdict="missing_critical",
    explanation="no invoice number or no stock code",
    broken="invoice_no IS NULL OR stock_code IS NULL",
)

# Listed in evaluation order; a removed row is attributed to the first rule it fails.
RULES = [
    UNPARSEABLE_DATE,
    SUSPICIOUS_PRICE,
    ZERO_QUANTITY,
    NEGATIVE_PRICE,
    EXACT_DUPLICATE,
    MISSING_CRITICAL,
]
QUARANTINE_RULES = [rule for rule in RULES if rule.quarantines]


def require_export_columns(export: DataFrame) -> None:
    """Raise ValueError if any of the eight required export columns is missing."""
    missing = [name for name in EXPORT_FIELDS if name not in export.columns]
    if missing:
        raise ValueError(f"The export lacks required columns: {', '.join(missing)}")


def deduplicate_export(export: DataFrame) -> DataFrame:
    """Deduplicate on the eight raw columns, adding a ``copies`` count and keeping the minimum ``source_file``, if present."""
    source_file_aggs = (
        [F.min("source_file").alias("source_file")]
        if "source_file" in export.columns
        else []
    )
    return aggregate_high_cardinality(
        export, EXPORT_FIELDS, count("*").alias("copies"), *source_file_aggs
    )


def parse_export(
    export: DataFrame, date_forms: Sequence[str] = text.SHOP_DATE_FORMATS
) -> DataFrame:
    """Add ``sold_at``, its ``date_form``, ``units`` and the unrounded ``price``. Unparseable numbers default to zero."""
    return export.withColumns(
        {
            "sold_at": text.read_timestamp("invoice_date", date_forms),
            "date_form": text.detect_date_format("invoice_date", date_forms),
            "units": coalesce(text.read_whole_number("quantity"), lit(0)),
            "price": coalesce(
                text.read_number("unit_price"), lit(0).cast("decimal(16,9)")
            ),
        }
    )


def evaluate_rules(
    export: DataFrame, date_forms: Sequence[str] = text.SHOP_DATE_FORMATS
) -> DataFrame:
    """Apply ``parse_export`` and add ``rule_name``: the first rule a row fails, or null if it passes all of them."""
    when_clauses = " ".join(
        f"WHEN {rule.broken} THEN '{rule.name}'" for rule in RULES if rule.broken
    )
    return parse_export(export, date_forms).withColumn(
        "rule_name", evaluate_once(expr(f"CASE {when_clauses} END"))
    )


def rule_attribute(attribute: str) -> Column:
    """Return the given attribute of the rule named by ``rule_name``, or null for rows that pass."""
    return coalesce(
        *(
            when(col("rule_name") == rule.name, getattr(rule, attribute))
            for rule in RULES
        )
    )


def is_quarantined() -> Column:
    """Return whether an evaluated row is quarantined for inspection rather than dropped or staged."""
    return col("rule_name").isin([rule.name for rule in QUARANTINE_RULES])


def standardize(parsed: DataFrame) -> DataFrame:
    """Replace raw strings with typed, normalized values, and add the line total and business flags.

    The total and flags use the unrounded price, so a line priced at a fraction of a cent still counts as a sale.
    """
    typed = parsed.withColumns(
        {
            "invoice_no": text.code("invoice_no"),
            "stock_code": text.code("stock_code"),
            "description": coalesce(text.trimmed("description"), lit(UNKNOWN_PRODUCT)),
            "quantity": col("units"),
            "invoice_date": col("sold_at"),
            "unit_price": col("price").cast(PRICE_TYPE),
            "customer_id": text.read_customer_id("customer_id"),
            "country": coalesce(text.title_case(col("country")), lit(UNKNOWN_COUNTRY)),
            "line_total": (col("units") * col("price")).cast(AMOUNT_TYPE),
        }
    )
    units, price = col("units"), col("price")
    is_cancellation = col("invoice_no").startswith("C")
    is_guest = col("customer_id").isNull()
    is_write_off = (units < 0) & (price == 0) & is_guest & ~is_cancellation
    return typed.withColumns(
        {
            "is_cancellation": is_cancellation,
            "is_adjustment": is_write_off,
            "is_guest_purchase": is_guest,
            "is_valid_sale": (units > 0) & (price > 0) & ~is_cancellation,
            "is_return": (units < 0) & ~is_write_off,
        }
    )


def get_valid_lines(evaluated: DataFrame) -> DataFrame:
    """Return the evaluated rows that pass every rule, standardized for staging."""
    return standardize(evaluated.filter(isnull("rule_name")))


def raw_row_json(prefix: str = "") -> Column:
    """Serialize the raw export columns with the given prefix as a JSON object keyed by CSV header name."""
    raw_row = struct(
        *(col(prefix + name).alias(header) for name, header in EXPORT_HEADERS.items())
    )
    return to_json(raw_row, {"ignoreNullFields": "false"})


def get_quarantined_rows(evaluated: DataFrame) -> DataFrame:
    """Return the evaluated rows to quarantine, with the reason and their raw values as both columns and JSON."""
    # This pre-filter eliminates nearly every row without needing the date, the most expensive field to parse.
    anomaly_predicate = " OR ".join(f"({rule.broken})" for rule in QUARANTINE_RULES)
    return evaluated.filter(expr(anomaly_predicate) & is_quarantined()).withColumns(
        {
            "dq_reason": rule_attribute("reason"),
            **{f"original_{name}": col(name) for name in EXPORT_FIELDS},
            "raw_row_json": raw_row_json(),
        }
    )
