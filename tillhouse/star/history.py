"""Customer account history as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillhouse.operators.merge import deduplicate_by_key
from tillhouse.operators.running import (
    highest,
    lowest,
    assign_range_chunks,
    add_running_aggregates,
    summed,
)


def change_history(edits: DataFrame) -> DataFrame:
    """Return one row per version of each customer's country and status, valid until the next version starts.

    The highest edit id breaks timestamp ties, and no-op edits do not create a version.
    Accounts with very long histories are split across tasks to avoid skew.
    """
    key_cols = ["customer_id"]
    order_cols = ["edited_at"]
    deduped = deduplicate_by_key(
        edits.dropna(subset=key_cols), key_cols + order_cols, "edit_id"
    )
    states = assign_range_chunks(
        deduped.withColumn("state", struct("country", "is_active")),
        key_cols + order_cols,
    )

    lagged = add_running_aggregates(
        states,
        key_cols,
        order_cols,
        before={"previous": highest(struct("edited_at", "state"))},
    )
    versions = add_running_aggregates(
        lagged.filter(~col("previous.state").eqNullSafe(col("state"))),
        key_cols,
        order_cols,
        before={"earlier_versions": summed(lit(1))},
        after={"valid_to": lowest(col("edited_at"))},
    )
    return versions.select(
        "customer_id",
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        "country",
        "is_active",
        col("edited_at").alias("valid_from"),
        "valid_to",
    )
