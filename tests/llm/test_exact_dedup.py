"""Tests that radix-based exact deduplication matches grouping by the full text."""

import random
from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from tests.helpers import row_multiset, values
from tests.llm.samples import query_duckdb, documents, edge_case_documents
from tillhouse.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tillhouse.llm.queries import exact_copies
from tillhouse.statements import load_statement


def test_distinguishes_texts_differing_by_one_byte_at_any_offset(cluster):
    rng, base = random.Random(1), "x" * 40_000
    offsets = (0, 31, 32, 1023, 1024, 33_791, 33_792, 39_999)
    variants = [
        base,
        base + "x",
        "é",
        "e",
        "x" * 1024,
        *(f"{base[:i]}y{base[i + 1 :]}" for i in offsets),
    ]
    texts = (
        [text[:9] + rng.choice(["", " ", "\r\n"]) + text[9:] for text in variants * 3]
        + ["hot"] * 200
        + ["alone"]
    )
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(text.split())].append(doc_id)
    expected = Counter()
    for doc_ids in groups.values():
        canonical_id = min(doc_ids, key=lambda doc_id: (-len(texts[doc_id]), doc_id))
        expected.update(
            (doc_id, canonical_id, len(doc_ids), doc_id == canonical_id)
            for doc_id in doc_ids
        )
    assert row_multiset(mark_exact_duplicates(documents(cluster, texts))) == expected


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = edge_case_documents(spark).withColumn("kept", lit("theirs"))
    deduped_df = drop_exact_duplicates(docs)
    assert values(deduped_df, "doc_id") == [None, -(2**63), 3, 4, 2**63 - 1]
    assert deduped_df.columns == docs.columns and row_multiset(
        deduped_df
    ) < row_multiset(docs)
    assert row_multiset(mark_exact_duplicates(docs).filter("doc_id = 4")) == Counter(
        [(4, 4, 3, True), (4, 4, 3, False)]
    )
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_exact_copies_matches_reference_sql(spark, sample_tables):
    assert row_multiset(exact_copies(spark, sample_tables)) == Counter(
        query_duckdb(sample_tables, load_statement("exact_copies"))
    )
