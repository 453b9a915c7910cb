"""Near-duplicate clustering: find candidates with Order MinHash, verify by banded alignment, take connected components.

Documents that share a sketch key form a bucket. Candidate pairs are never materialized: a task processes a bucket
and emits one edge per document it can link. Buckets too large for one task are split into tiles:

1. Compare within each tile, including the bucket's pivot (smallest id). This links a large cluster at linear cost.
2. Prune documents with too many unique k-mers to match any other, such as those that only quote a common passage.
3. Compare tiles outside the bucket's largest cluster with every other tile. Only this is quadratic; no link is lost.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import null_to_empty, add_salt, unpack_struct
from tillhouse.llm.order_minhash import SimilarityConfig, hash_words, labelled
from tillhouse.llm.tasks import map_rows, python_column
from tillhouse.operators.components import connected_components, relabel_nodes
from tillhouse.operators.joins import lookup_join, get_shuffle_partitions
from tillhouse.operators.merge import deduplicate_by_key
from tillhouse.operators.running import lowest, add_running_aggregates
from tillhouse.sources.scratch import materialize, materialize_and_clean_up

# Per-document overhead in k-mers, so that tiles of short documents also stay small.
TEXT_OVERHEAD = 100
DOCUMENT_KEY = ["doc_id", "version"]


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_kmers: int = 100_000,
) -> DataFrame:
    """Return one row per ``doc_id``, with its cluster's smallest id as ``class_id`` and ``kept`` true for that id.

    ``tile_kmers`` limits the amount of text per task and doesn't affect the result. Texts with the same words
    share a cluster, so null, empty and blank texts form one. Rows with the same id are deduplicated to one
    document, whose text is chosen deterministically. Rows with a null id can't be identified and are
    skipped. Other columns are ignored, and empty input produces empty output.
    """
    return _cluster_documents(docs, similarity, tile_kmers).drop("version")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_kmers: int = 100_000,
) -> DataFrame:
    """Keep one row per near-duplicate cluster and every row with a null id, with all columns unchanged."""
    keys_to_keep = _cluster_documents(docs, similarity, tile_kmers).filter("kept")
    keyed_docs = docs.select("doc_id", _text_hash(), struct("*").alias("row")).dropna(
        subset="doc_id"
    )
    deduplicated = keyed_docs.dropDuplicates(DOCUMENT_KEY).join(
        keys_to_keep, DOCUMENT_KEY, "left_semi"
    )
    return unpack_struct(deduplicated, "row").union(docs.filter(col("doc_id").isNull()))


def _text_hash() -> Column:
    return xxhash64(null_to_empty()).alias("version")


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, tile_kmers: int
) -> DataFrame:
    def build_clusters() -> DataFrame:
        texts = docs.select(
            col("doc_id").cast("long"), _text_hash(), null_to_empty().alias("text")
        ).dropna(subset="doc_id")
        sketches = _compute_sketches(texts, similarity)
        doc_labels = sketches.select(*DOCUMENT_KEY, col("original").alias("label"))
        for components in _iter_components(
            texts, sketches.filter("doc_id = original"), similarity, tile_kmers
        ):
            doc_labels = materialize(relabel_nodes(doc_labels, "label", components))
        clustered = add_running_aggregates(
            add_salt(doc_labels, "doc_id"),
            ["label"],
            [],
            overall={"class_id": lowest(col("doc_id"))},
        )
        return clustered.select(
            *DOCUMENT_KEY, "class_id", expr("class_id = doc_id").alias("kept")
        )

    return materialize_and_clean_up(docs.sparkSession, build_clusters)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute one sketch per id. ``original`` is the canonical id among documents with the same words."""
    return_type = "struct<digest binary, kmers bigint, keys array<bigint>>"
    sketch = python_column(
        texts.sparkSession, partial(map, similarity.sketch), return_type, col("text")
    )
    versions = texts.select(*DOCUMENT_KEY, sketch.alias("sketch")).select(
        *DOCUMENT_KEY, "sketch.*"
    )
    deduplicated = materialize(deduplicate_by_key(versions, ["doc_id"], "version"))
    return materialize(
        add_running_aggregates(
            add_salt(deduplicated, "doc_id"),
            ["digest"],
            [],
            overall={"original": lowest(col("doc_id"))},
        )
    )


def _iter_components(
    texts: DataFrame,
    canonical_docs: DataFrame,
    similarity: SimilarityConfig,
    tile_kmers: int,
) -> Iterator[DataFrame]:
    """Yield the connected components found within tiles, then any merges found by cross-tile comparison."""
    members = materialize(_bucket_members(canonical_docs, tile_kmers))
    hashed = python_column(
        texts.sparkSession, partial(map, hash_words), "binary", col("text")
    )
    # Candidates grow with the corpus, so they aren't broadcast. A shuffle hash join avoids sorting the texts.
    candidates = (
        canonical_docs.select(*DOCUMENT_KEY)
        .join(members, "doc_id", "left_semi")
        .hint("shuffle_hash")
    )
    word_hashes = materialize(
        texts.join(candidates, DOCUMENT_KEY, "left_semi").select(
            "doc_id", hashed.alias("words")
        )
    )

    assigned_tile = pmod(xxhash64("doc_id", "bucket"), "tiles")
    all_tiles = sequence(lit(0), col("tiles") - 1)
    tiles = when(col("doc_id") == col("pivot"), all_tiles).otherwise(
        array(assigned_tile)
    )
    members = members.withColumn("label", col("doc_id"))
    components = materialize(
        _link_components(
            members.withColumn("meeting", explode(tiles)), word_hashes, similarity
        )
    )
    yield components

    if members.filter("tiles > 1").isEmpty():
        return
    unresolved = materialize(
        _multi_class_buckets(
            materialize(relabel_nodes(members.filter("tiles > 1"), "label", components))
        )
    )
    if not unresolved.isEmpty():
        matchable = materialize(
            unresolved.join(
                _find_unmatchable_docs(unresolved, word_hashes, similarity),
                "doc_id",
                "left_anti",
            )
        )
        yield _link_components(
            _assign_tile_pairs(matchable, tile_kmers), word_hashes, similarity
        )


def _tile_count(tile_kmers: int, condition: Column | bool = True) -> Column:
    total_cost = F.sum(when(lit(condition), col("kmers") + TEXT_OVERHEAD).otherwise(0))
    return least(ceil(total_cost / tile_kmers), ceil(count_if(lit(condition)) / 2))


def _bucket_members(canonical_docs: DataFrame, tile_kmers: int) -> DataFrame:
    """Return members of non-singleton buckets, with the smallest id as ``pivot``. Identical buckets are deduplicated."""
    entries = canonical_docs.select("doc_id", "kmers", explode("keys").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("doc_id").alias("pivot"),
        bit_xor(xxhash64("doc_id")).alias("roll"),
        _tile_count(tile_kmers).alias("tiles"),
    )
    distinct_buckets = (
        buckets.filter("size > 1")
        .groupBy("size", "pivot", "roll", "tiles")
        .agg(F.min("bucket").alias("bucket"))
    )
    return lookup_join(
        entries, distinct_buckets.select("bucket", "pivot", "tiles"), "bucket"
    )


def _link_components(
    assignments: DataFrame, word_hashes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute connected components of document labels from the matches in each (``bucket``, ``meeting``) group."""

    def find_edges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group_rows in groupby(rows, lambda row: row[:2]):
            _, _, labels, texts = zip(*group_rows)
            yield from similarity.links(texts, labels)

    sort_cols = ["bucket", "meeting", "label"]
    partitioned = (
        assignments.join(word_hashes, "doc_id")
        .select(*sort_cols, "words")
        .repartition(get_shuffle_partitions(word_hashes), *sort_cols[:2])
    )
    edges = map_rows(
        partitioned.sortWithinPartitions(*sort_cols),
        find_edges,
        "one bigint, other bigint",
    )
    return connected_components(edges.distinct())


def _multi_class_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets with multiple clusters, flagging those in each bucket's largest as ``settled``."""
    clusters_by_bucket = members.groupBy("bucket", "label").count().groupBy("bucket")
    bucket_stats = clusters_by_bucket.agg(
        F.max(struct("count", "label")).alias("largest"), count("*").alias("classes")
    )
    unresolved = lookup_join(members, bucket_stats.filter("classes > 1"), "bucket")
    return unresolved.withColumn("settled", col("label") == col("largest.label"))


def _find_unmatchable_docs(
    members: DataFrame, word_hashes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find documents that would miss the similarity threshold even if one candidate had all their shared k-mers."""

    def extract_kmers(texts: list[bytes]) -> Iterator:
        return (labelled(similarity.kmers(text)).view("int64") for text in texts)

    kmers = python_column(
        word_hashes.sparkSession, extract_kmers, "array<bigint>", col("words")
    )
    doc_kmers = word_hashes.join(
        members.select("doc_id"), "doc_id", "left_semi"
    ).select("doc_id", kmers.alias("kmers"))
    docs_by_kmer = doc_kmers.select(
        "doc_id", size("kmers").alias("size"), explode("kmers").alias("kmer")
    ).groupBy("kmer")
    kmer_counts = docs_by_kmer.agg(
        count("*").alias("uses"),
        *(F.min(name).alias(name) for name in ("doc_id", "size")),
    )
    unique_kmer_counts = (
        kmer_counts.filter("uses = 1").groupBy("doc_id", "size").count()
    )
    return unique_kmer_counts.filter(
        col("size") - col("count") < similarity.threshold * col("size") - 1e-6
    ).select("doc_id")


def _assign_tile_pairs(members: DataFrame, tile_kmers: int) -> DataFrame:
    """Replicate each member to every tile pair involving its tile, skipping pairs where both tiles are ``settled``."""
    is_settled, num_unsettled_tiles, num_tiles, tile, other_tile = map(
        col, ("settled", "unsettled", "tiles", "tile", "partner")
    )
    tile_counts = members.groupBy("bucket").agg(
        _tile_count(tile_kmers, ~is_settled).alias("unsettled"),
        (
            _tile_count(tile_kmers, ~is_settled) + _tile_count(tile_kmers, is_settled)
        ).alias("tiles"),
    )
    doc_hash = xxhash64("doc_id")
    assigned_tile = when(
        is_settled,
        num_unsettled_tiles + pmod(doc_hash, num_tiles - num_unsettled_tiles),
    ).otherwise(pmod(doc_hash, num_unsettled_tiles))
    return (
        lookup_join(
            members.select("bucket", "doc_id", "label", "settled"),
            tile_counts.filter(num_unsettled_tiles > 0),
            "bucket",
        )
        .withColumn("tile", assigned_tile)
        .withColumn(
            "partner",
            explode(
                sequence(
                    lit(0),
                    when(is_settled, num_unsettled_tiles).otherwise(num_tiles) - 1,
                )
            ),
        )
        .withColumn(
            "meeting", least(tile, other_tile) * num_tiles + greatest(tile, other_tile)
        )
    )
