"""Tillhouse: an invoice-line data warehouse built on Spark.

Raw invoice exports are cleaned, loaded into staging, modelled as a star schema and published as data marts.
``Warehouse`` is the table catalog; the subpackages contain the jobs that load and query its tables.
"""

from tillhouse.session import build_session
from tillhouse.sources.catalog import Warehouse

__all__ = ["Warehouse", "build_session"]
