"""Query result caching, invalidated when an input table changes."""

import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.dates import utc_now
from tillhouse.sources.catalog import Warehouse

log = logging.getLogger(__name__)


def get_or_compute(
    warehouse: Warehouse,
    name: str,
    compute: Callable[..., DataFrame],
    inputs: Sequence[str],
    max_age: timedelta | None = None,
) -> DataFrame:
    """Return the cached result if still valid; otherwise run ``compute`` on the input tables and cache its result.

    A new version of any input invalidates the result, so loads need not clear the cache. ``max_age``
    sets an optional TTL; zero forces a refresh. Results are stored as tables and shared across applications.
    """
    cache_table = warehouse.table(f"_cache/{name}")
    sources = [warehouse.table(source) for source in inputs]
    input_versions = json.dumps(
        {source.path: source.version().number for source in sources}
    )
    if cache_table.mark("input_versions") == input_versions:
        age = utc_now() - datetime.fromisoformat(cache_table.mark("computed_at"))
        if max_age is None or age < max_age:
            log.info("Reusing the result of %s from %s ago", name, age)
            return cache_table.read()
    cache_metadata = {
        "input_versions": input_versions,
        "computed_at": utc_now().isoformat(),
    }
    return cache_table.replace(
        compute(*(source.read() for source in sources)), cache_metadata
    )
