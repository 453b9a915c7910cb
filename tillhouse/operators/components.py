"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, least, lit, struct, xxhash64

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

_EDGE_COLUMNS = ("one", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected ``edges`` (columns ``one`` and ``other``) with its ``component``.

    Each iteration merges every node into the minimum of itself and its neighbours. The first two
    order nodes by ID, which immediately collapses stars centred on their smallest node. Later ones use
    a new pseudo-random order each time. That removes a constant fraction of the nodes for any topology,
    so even a long chain converges in O(log n) iterations. The label is an arbitrary node of the component.
    """
    remaining = materialize(_symmetrize_edges(edges))
    mappings = []
    while not mappings or not remaining.isEmpty():
        ranks = (
            xxhash64(col, lit(len(mappings))) if len(mappings) > 1 else lit(0)
            for col in _EDGE_COLUMNS
        )
        node, neighbour = (
            struct(rank, F.col(col).alias("node"))
            for rank, col in zip(ranks, _EDGE_COLUMNS, strict=True)
        )
        by_node = remaining.groupBy(F.col("one").alias("node"))
        mappings.append(
            materialize(
                by_node.agg(F.min(least(node, neighbour))["node"].alias("component"))
            )
        )
        for col in _EDGE_COLUMNS:
            remaining = relabel_nodes(remaining, col, mappings[-1])
        remaining = materialize(remaining.filter("one != other").distinct())
    # Compose the mappings in reverse, so each join involves only the nodes remaining at that iteration.
    return reduce(
        lambda acc, mapping: relabel_nodes(mapping, "component", acc),
        reversed(mappings),
    )


def relabel_nodes(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its ``component``, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df,
        components.select("node", "component").toDF(node_col, "_label"),
        node_col,
        "left",
    )
    return joined.withColumn(node_col, coalesce("_label", node_col)).select(*df.columns)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(F.col("other").alias("one"), F.col("one").alias("other"))
    return edges.select(inline(array(struct("one", "other"), reversed_edge)))
