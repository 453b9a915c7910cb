"""Tests for PII patterns, tagger numerics and generalisation to unseen examples. All PII is synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from tests.helpers import row_multiset, values
from tests.llm.samples import documents, edge_case_documents, prose, stored
from tillhouse.llm import tagger as network
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.pii import find_personal_data, redact_personal_data, train_on_corpus
from tillhouse.llm.pii_patterns import KINDS, find_base_spans, is_plausible
from tillhouse.llm.queries import personal_data
from tillhouse.llm.tagger_training import loss_and_gradients, train_tagger, init_tagger

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TAGGER_ONLY_EXAMPLES = {
    "(415) 555-0132": "phone",
    "212-555-0188": "phone",
    "josé.pérez@example.org": "email",
    "jane [at] example [dot] com": "email",
    "3782 822463 10005": "card",
    "2001:db8:85a3:1f00:10:8a2e:370:7334": "ip",
}


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
            passes_luhn = (
                sum(
                    int(char)
                    for i, digit in enumerate(digits)
                    for char in str(digit * (1 + i % 2))
                )
                % 10
                == 0
            )
            in_range = kind == "ip" and max(map(int, match[0].split("."))) <= 255
            checks = {
                "ip": in_range,
                "card": 16 <= len(digits) <= 19 and passes_luhn,
                "phone": 8 <= len(digits) <= 15,
            }
            if checks.get(kind, True):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger(spark, small_tables):
    return train_on_corpus(read_corpus(spark, small_tables, "documents"))


def test_linear_time_search_matches_reference_patterns():
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        *"a_é@@..-+ ()01",
        "b.c",
        "255",
        "256",
        "0007",
        "1.2",
        "4242 4242 ",
        "42424242",
    ]
    for text in (
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(20_000)
    ):
        assert find_base_spans(text) == list(reference_spans(text)), text
        seen_kinds.update(kind for kind, _, _ in find_base_spans(text))
    assert (
        seen_kinds == set(KINDS)
        and find_base_spans("9" * 200_000 + "a" * 200_000) == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = init_tagger(["one", "other"], rng, np.float64)
    symbols = rng.integers(97, 101, size=(9, 3))
    tags = rng.integers(3, size=(9, 3))
    loss, gradients = loss_and_gradients(model, symbols, tags)
    for name, gradient in gradients.items():
        delta = rng.normal(0, 1e-8, gradient.shape)
        getattr(model, name)[...] += delta
        assert loss_and_gradients(model, symbols, tags)[0] - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        getattr(model, name)[...] -= delta


def test_segmented_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(2)
    paths = np.array([(0, *path, 0) for path in product(range(3), repeat=7)])
    for _ in range(200):
        scores = rng.normal(0, 2, (3, 7))
        transitions = rng.normal(0, 1.5, (3, 3))
        scores[0] += rng.choice([0, 6], size=7)
        totals = scores[paths[:, 1:-1], range(7)].sum(axis=1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        assert (
            network.viterbi_decode(scores, transitions).tolist()
            == paths[totals.argmax(), 1:-1].tolist()
        )


def test_detects_unseen_examples_across_window_boundaries(spark, tagger):
    offsets = range(network.CORE - 40, network.CORE + 5, 3)
    cases = [
        (kind, start, pii)
        for pii, kind in TAGGER_ONLY_EXAMPLES.items()
        for start in offsets
    ]
    texts = [
        f"{prose(start)[: start - 2]}s {pii} {prose(pii)}" for _, start, pii in cases
    ]
    spans = dict(
        find_personal_data(documents(spark, texts), tagger)
        .select("doc_id", "spans")
        .collect()
    )
    hits = [
        (kind, start, start + len(pii), False) in spans[n]
        for n, (kind, start, pii) in enumerate(cases)
    ]
    assert sum(hits) >= 0.9 * len(cases)


def test_is_plausible_validates_ip_octets_and_phone_length():
    assert is_plausible("ip", "192.0.2.255") and not is_plausible("ip", "192.0.2.256")
    assert all(
        is_plausible("phone", phone)
        for phone in ("+1 (415) 555-0132", "+44 20 7946 0958", "+298 12345")
    )
    assert not any(
        is_plausible("phone", phone)
        for phone in ("+1 415 555", "+1 (415) 555-0132 192.0.2.17")
    )


def test_redacts_phone_number_followed_by_ip_address(spark, tagger):
    text = f"{prose(1)} Call +1 (415) 555-0132 198.51.100.204 {prose(2)}"
    assert [kind for kind, _, _ in find_base_spans(text)] == ["ip"]
    redacted_df = redact_personal_data(documents(spark, [text]), tagger)
    assert values(redacted_df, "text") == [f"{prose(1)} Call [PHONE] [IP] {prose(2)}"]


def test_finds_no_pii_in_edge_case_or_benign_documents(spark, tagger):
    docs_df = edge_case_documents(spark)
    tagged_df = find_personal_data(docs_df, tagger)
    assert row_multiset(tagged_df.drop("spans")) == row_multiset(docs_df) and not any(
        values(tagged_df, "spans")
    )
    benign_text = "On 2019-03-14 at 12:30:45 we sold 1,200 of v2.0.13 for $4,999.00; see order 4242424242424241."
    assert values(
        find_personal_data(documents(spark, [benign_text]), tagger), "spans"
    ) == [[]]
    assert find_personal_data(documents(spark, []), tagger).count() == 0


def test_redacts_pii_at_end_of_long_text(spark, tagger):
    long_text = prose(1, 100_000)
    docs_df = documents(
        spark, [f"{long_text} Ask josé.pérez@example.org or +1 415 555 0132."]
    )
    assert values(redact_personal_data(docs_df, tagger), "text") == [
        f"{long_text} Ask [EMAIL] or [PHONE]."
    ]


def test_learns_new_entity_type_from_labelled_spans(spark):
    def make_example(seed):
        prefix = prose(seed, 9)
        member_id = f"ID/{random.Random(seed).randrange(10**5, 10**6)}"
        return f"{prefix} {member_id} {prose(-seed, 9)}", [
            ("member", len(prefix) + 1, len(prefix) + 10)
        ]

    schema = "text string, spans array<struct<kind string, start int, end int>>"
    labelled_df = spark.createDataFrame(
        [*map(make_example, range(1, 200)), (None, None)], schema
    )
    texts, spans = zip(*map(make_example, range(500, 520)))
    assert train_tagger(labelled_df, ["member"], steps=80).spans(texts) == list(spans)


def test_query_counts_and_hashes_base_spans(spark, small_tables):
    rows_by_id = {
        row.doc_id: row for row in personal_data(spark, small_tables).collect()
    }
    for document in stored(small_tables, "documents"):
        row, spans = rows_by_id.pop(document["doc_id"]), list(
            reference_spans(document["text"])
        )
        span_strings = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(span_strings)
    assert not rows_by_id
