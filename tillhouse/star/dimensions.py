"""Full rebuilds and upserts of the product and customer dimensions, preserving surrogate keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.dates import to_day, timestamp_literal, utc_now
from tillhouse.functions.keys import account_name, customer_identity, product_identity
from tillhouse.functions.money import PRICE_TYPE, divide_to_cents, total
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merge import (
    INSERTED,
    KEPT,
    deduplicate_by_key,
    get_key_high_water_mark,
    deduplicate_changes,
    upsert,
    assign_surrogate_keys,
)
from tillhouse.operators.reshape import union_by_name
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.inputs import literal_frame
from tillhouse.sources.tables import ProgressMarkers
from tillhouse.star.views import valid_sales

GUEST_COUNTRY = "MULTIPLE"

_BUSINESS_KEY = "business_key"


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name, surrogate key, business key, durable key, and default values for new rows."""

    table: str
    key: str
    business_key: Callable[[], Column]
    identity_column: str
    identity: Callable[[], Column]
    defaults: Mapping[str, object]


PRODUCTS = Dimension(
    "dim_product",
    "product_key",
    lambda: col("stock_code"),
    "product_pk_id",
    product_identity,
    {"is_active": True},
)
CUSTOMERS = Dimension(
    "dim_customer",
    "customer_key",
    account_name,
    "customer_pk_id",
    customer_identity,
    {"is_active": True, "is_guest": False},
)
DIMENSIONS = {dimension.table: dimension for dimension in (PRODUCTS, CUSTOMERS)}


def compute_product_profiles(staged_lines: DataFrame) -> DataFrame:
    """Compute the description, price statistics and sales date range of each stock code with a valid sale.

    ``max`` on a string column forces a sort-based aggregation, so rows are pre-aggregated by description.
    """
    description_stats = (
        valid_sales(staged_lines)
        .groupBy("stock_code", "description")
        .agg(
            count("*").alias("lines"),
            F.sum("unit_price").alias("prices"),
            F.min("unit_price").alias("lowest"),
            F.max("unit_price").alias("highest"),
            *_first_and_last_sale(),
        )
    )
    return description_stats.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        divide_to_cents(F.sum("prices"), F.sum("lines"), PRICE_TYPE).alias(
            "avg_unit_price"
        ),
        F.min("lowest").alias("min_unit_price"),
        F.max("highest").alias("max_unit_price"),
        to_day(F.min("first_sale")).alias("first_seen_date"),
        to_day(F.max("last_sale")).alias("last_seen_date"),
        F.sum("lines").alias("total_transactions"),
        lit(True).alias("is_active"),
    )


def compute_customer_profiles(staged_lines: DataFrame) -> DataFrame:
    """Compute the country, purchase date range, order count and revenue of each customer with a valid sale.

    Lines with a null customer id roll up into one guest row, which is emitted even if there are no such lines.
    Pre-aggregating by invoice avoids skew by spreading the guest and other hot keys across tasks.
    """
    orders = (
        valid_sales(staged_lines)
        .groupBy("customer_id", "invoice_no", "country")
        .agg(F.sum("line_total").alias("revenue"), *_first_and_last_sale())
    )
    guest_placeholder = literal_frame(
        staged_lines.sparkSession, {"customer_id": "bigint"}, [[None]]
    )
    is_guest = isnull("customer_id")
    return (
        union_by_name([orders, guest_placeholder])
        .groupBy("customer_id")
        .agg(
            when(is_guest, GUEST_COUNTRY).otherwise(F.max("country")).alias("country"),
            is_guest.alias("is_guest"),
            to_day(F.min("first_sale")).alias("first_purchase_date"),
            to_day(F.max("last_sale")).alias("last_purchase_date"),
            count_distinct("invoice_no").alias("total_orders"),
            total("revenue").alias("total_revenue"),
            lit(True).alias("is_active"),
        )
    )


def build_products(warehouse: Warehouse, staged_lines: DataFrame) -> DataFrame:
    """Rebuild the product dimension from the staged lines."""
    return _rebuild_dimension(
        warehouse, PRODUCTS, compute_product_profiles(staged_lines)
    )


def build_customers(warehouse: Warehouse, staged_lines: DataFrame) -> DataFrame:
    """Rebuild the customer dimension from the staged lines."""
    return _rebuild_dimension(
        warehouse, CUSTOMERS, compute_customer_profiles(staged_lines)
    )


def upsert_products(warehouse: Warehouse, staged_lines: DataFrame) -> DataFrame:
    """Upsert products from the staged lines, preserving keys, first-seen dates and ``is_active``."""
    price_columns = ["avg_unit_price", "min_unit_price", "max_unit_price"]
    update_columns = [
        "description",
        *price_columns,
        "last_seen_date",
        "total_transactions",
    ]
    return merge_into(
        warehouse, PRODUCTS, compute_product_profiles(staged_lines), update_columns
    )


def upsert_customers(warehouse: Warehouse, staged_lines: DataFrame) -> DataFrame:
    """Upsert customers from the staged lines, preserving keys, first purchase dates and the guest's country."""
    update_exprs = {
        name: col("new")[name]
        for name in ("last_purchase_date", "total_orders", "total_revenue")
    }
    update_exprs["country"] = when(col("new.is_guest"), col("old.country")).otherwise(
        col("new.country")
    )
    return merge_into(
        warehouse, CUSTOMERS, compute_customer_profiles(staged_lines), update_exprs
    )


def apply_customer_edits(
    warehouse: Warehouse, edits: DataFrame, as_patch: bool = False
) -> DataFrame:
    """Update each customer's country and status from their latest edit, inserting unknown customers.

    Edits are ordered by timestamp, with the highest id breaking ties. The dimension tracks the last applied
    edit, so edits may arrive out of order, within or across calls. Returns the rows written:
    the full dimension, or only the changed rows if ``as_patch`` is set.
    """
    latest_edits = deduplicate_by_key(
        edits.dropna(subset="customer_id"), ["customer_id"], "edited_at", "edit_id"
    )
    changes = latest_edits.withColumnsRenamed(
        {"edited_at": "last_edited_at", "edit_id": "last_edit_id"}
    )
    old, new = (
        struct(f"{side}.last_edited_at", f"{side}.last_edit_id")
        for side in ("old", "new")
    )
    update_columns = ["country", "is_active", "last_edited_at", "last_edit_id"]
    if not as_patch:
        return merge_into(warehouse, CUSTOMERS, changes, update_columns, new >= old)
    target = lookup_join(
        warehouse.dim_customer.read(),
        changes.select("customer_id"),
        "customer_id",
        "left_semi",
    )
    changed = _merge_changes(
        CUSTOMERS, target, changes, update_columns, new > old
    ).filter(col("merge_action") != KEPT)
    return warehouse.dim_customer.patch(
        *_assign_dimension_keys(warehouse, CUSTOMERS, changed)
    )


def upsert_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    changes: DataFrame,
    on: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert arbitrary changes into a dimension using the merge keys ``on``, and return the full dimension.

    Existing rows keep their surrogate keys and new rows get unused ones. Changes with a null merge key
    cannot identify a dimension member and are ignored.
    """
    changes = deduplicate_changes(changes.dropna(subset=list(on)), on, order_by)
    return merge_into(
        warehouse,
        dimension,
        changes if dimension.key in on else changes.drop(dimension.key),
        on=on,
    )


def merge_into(
    warehouse: Warehouse,
    dimension: Dimension,
    changes: DataFrame,
    update: Sequence[str] | Mapping[str, Column] | None = None,
    update_condition: Column | None = None,
    on: Sequence[str] = (),
) -> DataFrame:
    """Upsert changes into a dimension, by default on its business key, then write and return the full dimension."""
    table = warehouse.table(dimension.table)
    merged = _merge_changes(
        dimension, table.read(), changes, update, update_condition, on
    )
    return table.replace(*_assign_dimension_keys(warehouse, dimension, merged))


def with_durable_key(dimension: Dimension, df: DataFrame) -> DataFrame:
    """Populate the dimension's durable key column, deriving the key where it is missing or null."""
    existing_columns = (
        [dimension.identity_column] if dimension.identity_column in df.columns else []
    )
    return df.withColumn(
        dimension.identity_column, coalesce(*existing_columns, dimension.identity())
    )


def _first_and_last_sale() -> list[Column]:
    return [
        F.min("invoice_date").alias("first_sale"),
        F.max("invoice_date").alias("last_sale"),
    ]


def _merge_changes(
    dimension: Dimension,
    target: DataFrame,
    changes: DataFrame,
    update: Sequence[str] | Mapping[str, Column] | None,
    update_condition: Column | None,
    on: Sequence[str] = (),
) -> DataFrame:
    update = changes.columns if update is None else update
    defaults = {
        name: lit(value)
        for name, value in dimension.defaults.items()
        if name not in changes.columns
    }
    inputs = [target.drop("merge_action"), changes.withColumns(defaults)]
    if not on:
        inputs, on = [
            df.withColumn(_BUSINESS_KEY, dimension.business_key()) for df in inputs
        ], [_BUSINESS_KEY]
    modified_at = when(col("merge_action") == KEPT, col("modified_at")).otherwise(
        timestamp_literal(utc_now())
    )
    return upsert(*inputs, on, update, update_condition).withColumn(
        "modified_at", modified_at
    )


def _rebuild_dimension(
    warehouse: Warehouse, dimension: Dimension, df: DataFrame
) -> DataFrame:
    """Overwrite the dimension. Existing members keep their surrogate keys, which the fact table still references."""
    table = warehouse.table(dimension.table)
    df = df.withColumns(
        {"modified_at": timestamp_literal(utc_now()), "merge_action": lit(INSERTED)}
    )
    if table.exists():
        existing_keys = table.read().groupBy(
            dimension.business_key().alias(_BUSINESS_KEY)
        )
        existing_keys = existing_keys.agg(F.min(dimension.key).alias(dimension.key))
        df = df.withColumn(_BUSINESS_KEY, dimension.business_key()).join(
            existing_keys, _BUSINESS_KEY, "left"
        )
    return table.replace(*_assign_dimension_keys(warehouse, dimension, df))


def _assign_dimension_keys(
    warehouse: Warehouse, dimension: Dimension, df: DataFrame
) -> tuple[DataFrame, ProgressMarkers]:
    """Assign surrogate and durable keys, and return the rows with the high-water mark used.

    New surrogate keys also exceed those in the fact tables, so an orphaned fact row cannot join to the wrong member.
    """
    high_water_mark = get_key_high_water_mark(
        dimension.key, warehouse.table(dimension.table), *warehouse.fact_tables
    )
    keyed = assign_surrogate_keys(
        df, dimension.key, high_water_mark, [dimension.business_key()]
    )
    return keyed.withColumn(dimension.identity_column, dimension.identity()), {
        dimension.key: high_water_mark
    }
