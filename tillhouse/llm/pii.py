"""Detect PII using regex patterns for standard formats plus a character-level tagger.

The tagger processes every character and adds what the patterns miss: accented or obfuscated email
addresses, IPv6 addresses, shorter card numbers and phone numbers without a country code. The model is
only a few kilobytes and is serialized with each task, so the corpus is scanned once with no shuffle.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.llm.corpus import null_to_empty
from tillhouse.llm.pii_labels import bootstrap_labels
from tillhouse.llm.pii_patterns import KINDS, find_base_spans, is_plausible
from tillhouse.llm.tagger import Span, Tagger
from tillhouse.llm.tagger_training import train_tagger
from tillhouse.llm.tasks import python_column

SPANS_TYPE = "array<struct<kind string, start int, end int, is_base boolean>>"


def train_on_corpus(docs: DataFrame, seed: int = 0) -> Tagger:
    """Train a tagger on an unlabelled corpus. If you have labelled spans of any kind, use ``train_tagger``."""
    return train_tagger(bootstrap_labels(docs, seed=seed), KINDS, seed=seed)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace a ``spans`` column with each text's PII spans, sorted by kind and then start offset.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and an ``is_base`` flag
    for regex matches, which are always retained. Spans depend only on the text, so invalid ids and duplicate
    rows have no effect. Null and empty texts have no spans, and empty input produces empty output.
    """
    return docs.withColumn(
        "spans",
        python_column(
            docs.sparkSession,
            partial(_detect_spans, tagger),
            SPANS_TYPE,
            null_to_empty(),
        ),
    )


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged, and null text becomes an empty string.
    """

    def redact_batch(texts: list[str]) -> Iterator[str]:
        for text, spans in zip(texts, _detect_spans(tagger, texts)):
            parts, cursor = [], 0
            for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
                if start >= cursor:
                    parts += [text[cursor:start], f"[{kind.upper()}]"]
                cursor = max(cursor, end)
            yield "".join(parts) + text[cursor:]

    return docs.withColumn(
        "text",
        python_column(docs.sparkSession, redact_batch, "string", null_to_empty()),
    )


def _detect_spans(tagger: Tagger, texts: list[str]) -> Iterator[list[tuple]]:
    kind_order = [*KINDS, *tagger.kinds]
    for text, predicted_spans in zip(texts, tagger.spans(texts)):
        base_spans, covered = find_base_spans(text), bytearray(len(text))
        for _, start, end in base_spans:
            covered[start:end] = b"\1" * (end - start)
        extra_spans = [
            span
            for span in predicted_spans
            if 0 in covered[span[1] : span[2]] and _is_valid_span(text, span)
        ]
        spans = [(*span, True) for span in base_spans] + [
            (*span, False) for span in extra_spans
        ]
        yield sorted(spans, key=lambda span: (kind_order.index(span[0]), *span[1:]))


def _is_valid_span(text: str, span: Span) -> bool:
    """Check that a predicted span is plausible and is not part of a longer word or number."""
    kind, start, end = span
    has_word_boundaries = (
        not text[start - 1 : start].isalnum() and not text[end : end + 1].isalnum()
    )
    return has_word_boundaries and is_plausible(kind, text[start:end])
