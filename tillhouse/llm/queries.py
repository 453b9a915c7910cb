"""``query(spark, data_dir)`` entry points that run each corpus operator on a full table with default parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, lit, sha2, transform

from tillhouse.llm import stages, warc
from tillhouse.llm.corpus import null_to_empty, read_corpus
from tillhouse.llm.exact_dedup import dedup_key, mark_exact_duplicates
from tillhouse.llm.mixing import cycling_weights, plan_mixture
from tillhouse.llm.near_dedup import near_duplicate_classes
from tillhouse.llm.pii import find_personal_data, train_on_corpus
from tillhouse.llm.pii_patterns import KINDS
from tillhouse.llm.quality import assess_quality
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.toxicity import score_toxicity
from tillhouse.sources.scratch import (
    materialize_and_clean_up,
    scratch_folder,
    scratch_scope,
)

SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum of its token ids."""
    return stages.packed(
        spark, read_corpus(spark, data_dir, "documents"), data_dir
    ).drop("ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the regex-matched spans."""
    docs = read_corpus(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    digest = sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    pii_df = find_personal_data(docs, train_on_corpus(docs))
    return pii_df.select(
        "doc_id",
        *map(count_base_spans, KINDS),
        digest,
        serialize_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the weighted-vote quality filter."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = assess_quality(read_corpus(spark, data_dir, "documents"))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "p_good")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored_df = score_toxicity(
        read_corpus(spark, data_dir, "documents"),
        stages.train_toxicity_model(spark, data_dir),
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", stages.held_out().alias("held_out"), "score", predicted
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and alignment similarity >= 0.8."""
    return near_duplicate_classes(read_corpus(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences, with a digest for auditing."""
    digest = sha2(dedup_key(), 256).alias("text_sha256")
    marked_df = mark_exact_duplicates(
        read_corpus(spark, data_dir, "documents"), ["doc_id", digest]
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in a corpus-sized mixture, with source weights cycling through 1, 2, 3."""
    docs = read_corpus(spark, data_dir, "documents")
    return plan_mixture(docs, cycling_weights(docs)).usage()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, make the archives seekable, and describe each page read back via the indexes."""

    def run_round_trip() -> DataFrame:
        seekable_dir = scratch_folder(spark)
        with scratch_scope():
            raw_dir = f"{scratch_folder(spark)}/archives"
            warc.write_archives(read_corpus(spark, data_dir, "pages"), raw_dir)
            corrupt_archive = (
                warc.normalise_archives(spark, raw_dir, seekable_dir)
                .dropna(subset="damage")
                .first()
            )
        if corrupt_archive:
            raise OSError(
                f"{corrupt_archive.source} is damaged: {corrupt_archive.damage}"
            )
        return warc.resolve_revisits(
            warc.fetch_records(warc.read_index(spark, seekable_dir))
        )

    return materialize_and_clean_up(spark, run_round_trip)


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for 40 shards with balanced row counts, stratified by source."""
    text_bytes = null_to_empty().cast("binary")
    size = (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size")
    docs = read_corpus(spark, data_dir, "documents")
    sharded_df = assign_shards(
        docs.select("doc_id", "source", size, crc32(text_bytes).alias("text_crc32")),
        SHARDS,
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "source",
    )
