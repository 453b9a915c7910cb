"""Sales cube by month, country and category with all subtotals, for drill-down dashboards."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    struct,
    transform,
    xxhash64,
)

from tillhouse.functions.money import total
from tillhouse.loading.rules import UNKNOWN_COUNTRY
from tillhouse.star.views import valid_sales, with_customer, with_month, with_product

ATTRIBUTES = ["sale_month", "country", "category_code"]


def revenue_cube(
    fact: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate orders, customers, units and revenue of valid sales per cube cell. Null marks a rolled-up dimension."""
    sales_df = with_customer(
        with_product(with_month(valid_sales(fact)), products, "category_code"),
        customers,
        "country",
    )
    sales_df = sales_df.fillna({"country": UNKNOWN_COUNTRY})
    base_cells_df = sales_df.groupBy(*ATTRIBUTES).agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue")
    )
    cube_df = base_cells_df.cube(*ATTRIBUTES).agg(
        F.grouping_id().alias("level"),
        F.sum("units").alias("units"),
        total("revenue").alias("revenue"),
    )
    return (
        cube_df.withColumn("cell", xxhash64("level", *ATTRIBUTES))
        .join(_count_distinct_per_cell(sales_df, "invoice_no", "order_count"), "cell")
        .join(
            _count_distinct_per_cell(sales_df, "customer_key", "customer_count"), "cell"
        )
        .select(*ATTRIBUTES, "order_count", "customer_count", "units", "revenue")
    )


def _count_distinct_per_cell(
    sales_df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Count distinct ``value_col`` values per ``cell``, a hash of the grouping ID and dimension values.

    Distinct counts are non-additive, and ``cube`` would shuffle every row eight times. Instead, each
    value is shuffled once with the set of base (finest-grain) cells it appears in, which is bounded by
    the cube's size. The value is then counted once in every cell that those base cells roll up to.
    """

    def get_rollup_keys(base_cell: Column) -> Column:
        grouping_sets = product(
            *((base_cell[attribute], lit(None)) for attribute in ATTRIBUTES)
        )
        return array(
            *(
                xxhash64(lit(grouping_id).cast("bigint"), *cols)
                for grouping_id, cols in enumerate(grouping_sets)
            )
        )

    cells_by_value_df = sales_df.groupBy(value_col).agg(
        collect_set(struct(*ATTRIBUTES)).alias("finest")
    )
    cell_key = explode(array_distinct(flatten(transform("finest", get_rollup_keys))))
    return (
        cells_by_value_df.select(cell_key.alias("cell"))
        .groupBy("cell")
        .agg(count("*").alias(output_col))
    )
