"""Pipeline that filters, deduplicates, mixes and packs a raw corpus into training sequences."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import stages
from tillhouse.llm.corpus import read_corpus
from tillhouse.sources.scratch import materialize_and_clean_up

STAGES = [
    ("toxicity", stages.without_toxic),
    ("exact_dedup", stages.without_exact_copies),
    ("near_dedup", stages.without_near_copies),
    ("mixing", stages.mixed),
    ("packing", stages.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the pieces of the packed sequences.

    Each stage's output is materialized as Parquet on shared storage and read back by the next
    stage, so losing an executor never forces an earlier stage to be recomputed.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
