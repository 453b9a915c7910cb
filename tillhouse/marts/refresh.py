"""Mart refresh and publishing. Readers see the previous version until the new one is written and validated."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, make_date, struct

from tillhouse.functions.dates import timestamp_literal, utc_now
from tillhouse.marts import definitions
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.inputs import literal_frame

log = logging.getLogger(__name__)

REFRESHED_UNTIL = "refreshed_until"


@dataclass(frozen=True)
class Mart:
    """A mart's table name, transformation, input tables, unique key and revenue column."""

    name: str
    definition: Callable[..., DataFrame]
    inputs: Sequence[str]
    key: Sequence[str]
    revenue: str = "total_revenue"
    is_dated: bool = False

    def compute(self, warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
        """The mart's rows from the warehouse's current tables. ``as_of`` defaults to today."""
        date_args = [as_of or utc_now().date()] if self.is_dated else []
        return self.definition(*warehouse.read(*self.inputs), *date_args)

    def publish(self, warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
        """Recompute and overwrite the mart table, and return it."""
        return warehouse.table(self.name).replace(self.compute(warehouse, as_of))


_FACT = ["fact_lines"]
_WITH_PRODUCTS = ["fact_lines", "dim_product"]
_WITH_CUSTOMERS = ["fact_lines", "dim_customer"]

CATEGORIES = Mart(
    "mart_category_analysis",
    definitions.category_analysis,
    _WITH_PRODUCTS,
    ["category_code"],
)
COUNTRIES = Mart(
    "mart_country_performance",
    definitions.country_performance,
    _WITH_CUSTOMERS,
    ["country"],
)
SEGMENTS = Mart(
    "mart_customer_segments",
    definitions.customer_segments,
    _WITH_CUSTOMERS,
    ["customer_key"],
    revenue="lifetime_value",
    is_dated=True,
)
DAILY = Mart(
    "mart_daily_trend",
    definitions.daily_trend,
    _FACT,
    ["date_value"],
    revenue="revenue",
)
MONTHLY = Mart(
    "mart_monthly_summary", definitions.monthly_summary, _FACT, ["year", "month"]
)
TOP_PRODUCTS = Mart(
    "mart_top_products", definitions.top_products, _WITH_PRODUCTS, ["product_key"]
)

MARTS = [CATEGORIES, COUNTRIES, SEGMENTS, DAILY, MONTHLY, TOP_PRODUCTS]


class RefreshResult(NamedTuple):
    """The result of one mart refresh. On failure, ``status`` holds the error and ``row_count`` is None."""

    view_name: str
    status: str
    duration_seconds: float
    row_count: int | None

    @property
    def failed(self) -> bool:
        return self.status != "SUCCESS"


REFRESH_RESULT_COLUMNS = {
    "view_name": "string",
    "status": "string",
    "duration_seconds": "double",
    "row_count": "bigint",
}


def refresh_marts(
    warehouse: Warehouse, as_of: date | None = None, marts: Sequence[Mart] = MARTS
) -> list[RefreshResult]:
    """Refresh the marts concurrently. A failed mart keeps its previous version and doesn't stop the others."""
    return run_concurrently(
        warehouse.spark,
        *(partial(_refresh_mart, warehouse, mart, as_of) for mart in marts),
    )


def publish_marts(
    warehouse: Warehouse, as_of: date | None = None, marts: Sequence[Mart] = MARTS
) -> None:
    """Refresh the marts as a pipeline step, raising ``RuntimeError`` if any refresh fails."""
    failures = [
        result for result in refresh_marts(warehouse, as_of, marts) if result.failed
    ]
    if failures:
        raise RuntimeError(
            "; ".join(f"{result.view_name} {result.status}" for result in failures)
        )


def _refresh_mart(
    warehouse: Warehouse, mart: Mart, as_of: date | None
) -> RefreshResult:
    start_time = time.monotonic()
    try:
        draft = warehouse.table(mart.name).draft(mart.compute(warehouse, as_of))
        row_count, key_count = (
            draft.read().agg(count("*"), count_distinct(struct(*mart.key))).first()
        )
        if row_count != key_count:
            raise ValueError(
                f"{row_count - key_count} rows repeat the key {', '.join(mart.key)}"
            )
        draft.replace()
    except Exception as error:
        log.exception("Could not refresh %s", mart.name)
        return RefreshResult(
            mart.name, f"FAILED: {error}", time.monotonic() - start_time, None
        )
    return RefreshResult(mart.name, "SUCCESS", time.monotonic() - start_time, row_count)


def refresh_changed_months(
    warehouse: Warehouse, last_refresh: datetime | None = None
) -> DataFrame:
    """Incrementally refresh the monthly mart for months with fact rows loaded at or after ``last_refresh``.

    Returns those months' mart rows with their ``new_lines`` count. Distinct counts aren't
    additive, so each changed month is fully recomputed; other months' facts aren't aggregated.
    ``last_refresh`` defaults to the watermark saved by the previous call, just after the latest
    ``loaded_at`` it processed. If the mart doesn't exist yet, all months are computed.
    """
    table = warehouse.table(MONTHLY.name)
    fact = warehouse.fact.read()
    watermark = last_refresh or datetime.fromisoformat(
        table.mark(REFRESHED_UNTIL) or datetime.min.isoformat()
    )
    changes = (
        fact.filter(col("loaded_at") >= timestamp_literal(watermark))
        .groupBy("sale_month")
        .agg(count("*").alias("new_lines"), F.max("loaded_at").alias("newest"))
        .collect()
    )
    changed_months = [row.sale_month for row in changes]

    if table.exists():
        unchanged = table.read().filter(
            ~make_date("year", "month", lit(1)).isin(changed_months)
        )
        summary = unchanged.unionByName(
            definitions.monthly_summary(
                fact.filter(col("sale_month").isin(changed_months))
            )
        )
    else:
        summary = definitions.monthly_summary(fact)
    new_watermark = max(
        [watermark, *(row.newest + timedelta(microseconds=1) for row in changes)]
    )
    published = table.replace(summary, {REFRESHED_UNTIL: new_watermark.isoformat()})

    counts = [
        (row.sale_month.year, row.sale_month.month, row.new_lines) for row in changes
    ]
    new_lines = literal_frame(
        warehouse.spark, {"year": "int", "month": "int", "new_lines": "bigint"}, counts
    )
    return new_lines.join(published, ["year", "month"])
