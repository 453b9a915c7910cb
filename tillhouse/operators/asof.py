"""As-of join: match each row to the latest event at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, struct

from tillhouse.functions.columns import only_if
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.reshape import union_by_name
from tillhouse.operators.running import (
    highest,
    assign_range_chunks,
    add_running_aggregates,
)


def asof_join(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str, id_col: str
) -> DataFrame:
    """Add a ``match`` column holding the latest event with the same keys at or before each row's timestamp.

    ``match`` is a struct of the event's non-key columns, or null. ``id_col`` must be unique on each
    side. Timestamp ties go to the higher ID, and a row never matches the event with its own ID.
    Instead of joining rows to events, this sorts their union and forward-fills the latest event,
    so the work for a hot key is linear and distributed across all tasks.
    """
    payload_cols = [
        name for name in events.columns if name not in (*keys, time_col, id_col)
    ]
    candidate_events = lookup_join(
        events, df.select(*keys).distinct(), keys, "left_semi"
    ).select(
        *keys,
        time_col,
        id_col,
        lit(False).alias("_last"),
        struct(time_col, id_col, *payload_cols).alias("_event")
    )
    # Each row appears twice: after all events with its timestamp, and just before where its own event
    # would sort. The latter copy finds the previous event, in case the latest one is the row itself.
    timeline = union_by_name(
        [candidate_events, df.withColumn("_last", explode(lit([False, True])))]
    )
    order = [time_col, "_last", id_col, "_is_event"]
    chunked = assign_range_chunks(
        timeline.withColumn("_is_event", isnotnull("_event")), [*keys, *order]
    )

    filled = add_running_aggregates(
        chunked, keys, order, before={"match": highest(col("_event"))}
    ).filter("NOT _is_event")
    non_self_match = only_if(col("match")[id_col] != col(id_col), "match")
    return filled.groupBy(*df.columns).agg(F.max(non_self_match).alias("match"))
