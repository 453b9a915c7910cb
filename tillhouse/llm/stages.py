"""Default operator parameters and the ``stage(spark, docs, data_dir)`` pipeline stages that apply them.

Every stage except packing returns rows from its input with all columns preserved. See the underlying
operator for how each stage handles edge cases.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.mixing import cycling_weights, plan_mixture
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.packing import pack_sequences, sequence_pieces
from tillhouse.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
FOLDS = 5


def held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels_df = read_corpus(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(read_corpus(spark, data_dir, "documents"), labels_df)


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic."""
    return drop_toxic(docs, train_toxicity_model(spark, data_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def without_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample sources to match weights cycling through 1, 2, 3, and interleave their documents."""
    return plan_mixture(docs, cycling_weights(docs)).documents()


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack 2048-token sequences using the tokenizer in ``TOKENIZER_DIR`` and return their pieces with token ids."""
    return sequence_pieces(
        pack_sequences(
            docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID
        )
    )
