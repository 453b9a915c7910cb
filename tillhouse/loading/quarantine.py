"""Quarantine anomalous rows and recover those whose only problem is an invalid price."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, min_by, when

from tillhouse import schemas
from tillhouse.functions import text
from tillhouse.loading import rules
from tillhouse.loading.runs import start_run
from tillhouse.operators.joins import lookup_join, filter_new_rows
from tillhouse.operators.merge import get_key_high_water_mark, assign_surrogate_keys
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.tables import Draft, Table

RECOVERED = "recovered"
RECOVERED_FIELDS = [
    "invoice_no",
    "stock_code",
    "invoice_date",
    "quantity",
    "customer_id",
    "unit_price",
    "line_total",
]


def write_quarantine_draft(warehouse: Warehouse, quarantined_rows: DataFrame) -> Draft:
    """Write ``get_quarantined_rows`` output, with audit columns already added, to a draft with new quarantine IDs.

    The rows are a small fraction of the export, so they are rebalanced to avoid one small file per scan task.
    """
    high_water_mark = get_key_high_water_mark("quarantine_id", warehouse.quarantine)
    return warehouse.quarantine.draft(
        assign_surrogate_keys(
            quarantined_rows.hint("rebalance"), "quarantine_id", high_water_mark
        )
    )


def quarantine_anomalies(warehouse: Warehouse, export: DataFrame) -> DataFrame:
    """Append the export's anomalous rows to the quarantine table and return them. Other rows are not loaded."""
    run = start_run(warehouse)
    quarantined_rows = rules.get_quarantined_rows(
        rules.evaluate_rules(export)
    ).withColumns(run.stamps("quarantined_at"))
    return write_quarantine_draft(warehouse, quarantined_rows).append(run.marks())


def recovered_lines(warehouse: Warehouse) -> Table:
    """Return the table of recovered rows, which has the staging schema plus the source ``quarantine_id``."""
    return warehouse.table(
        "recovered_lines", {"quarantine_id": "bigint", **schemas.STAGED_LINES}
    )


def reprice_quarantined(quarantine: DataFrame, products: DataFrame) -> DataFrame:
    """Reprice each quarantined row at its product's average price, standardize it, and add the recovery ``outcome``."""
    original_rows = quarantine.select(
        "quarantine_id",
        "rule_name",
        *(col(f"original_{name}").alias(name) for name in schemas.EXPORT_FIELDS),
    )
    avg_prices = (
        products.filter(col("avg_unit_price") > 0)
        .groupBy("stock_code")
        .agg(min_by("avg_unit_price", "product_key").alias("price"))
    )
    unpriced = (
        rules.parse_export(original_rows)
        .drop("price")
        .withColumn("stock_code", text.code("stock_code"))
    )
    required_rules = (
        rules.MISSING_CRITICAL,
        rules.UNPARSEABLE_DATE,
        rules.ZERO_QUANTITY,
    )
    outcome = (
        when(
            ~col("rule_name").isin(
                rules.SUSPICIOUS_PRICE.name, rules.NEGATIVE_PRICE.name
            ),
            "other_rule",
        )
        .when(expr(" OR ".join(rule.broken for rule in required_rules)), "incomplete")
        .when(isnull("price"), "no_price")
        .otherwise(RECOVERED)
    )
    return rules.standardize(
        lookup_join(unpriced, avg_prices, "stock_code", "left").withColumn(
            "outcome", outcome
        )
    )


def recover_quarantined(warehouse: Warehouse) -> DataFrame:
    """Append newly recoverable rows to ``recovered_lines`` and return the outcome for every quarantined row.

    The quarantine table is an audit trail and is not modified. The next warehouse build or update
    reads the recovered lines along with staging.
    """
    repriced = reprice_quarantined(
        warehouse.quarantine.read(), warehouse.dim_product.read()
    )
    is_recovered = col("outcome") == RECOVERED
    table = recovered_lines(warehouse)
    new_lines = filter_new_rows(
        repriced.filter(is_recovered), table.read(), "quarantine_id"
    )
    table.append(
        new_lines.withColumns(
            {**start_run(warehouse).stamps(), "source_file": lit("quarantine")}
        )
    )
    return repriced.select(
        "quarantine_id",
        "outcome",
        *(when(is_recovered, col(name)).alias(name) for name in RECOVERED_FIELDS),
    )
