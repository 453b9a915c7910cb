"""Tests that partitioning matches Karmarkar-Karp differencing and that packed sequences match tokenizer output."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    edge_case_documents,
    stored,
)
from tillhouse.llm import token_ids
from tillhouse.llm.differencing import partition_balanced
from tillhouse.llm.packing import fill_windows, pack_sequences, sequence_pieces
from tillhouse.llm.queries import packed_pieces


def tokenizer_file(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_differencing(sizes, num_partitions):
    partials = [[size] + [0] * (num_partitions - 1) for size in sizes]
    while len(partials) > 1:
        *partials, left, right = sorted(
            partials, key=lambda totals: max(totals) - min(totals)
        )
        partials.append(
            [x + y for x, y in zip(sorted(left), sorted(right, reverse=True))]
        )
    return sorted(filter(None, partials[0]))


@pytest.mark.parametrize("count", [1, 2, 3, 17, 80])
def test_partition_balanced_matches_reference_differencing(count):
    sizes = random.Random(count).sample(range(1, 10**12), 60)
    partitions = partition_balanced(sizes, count)
    assert sorted(
        sum(sizes[i] for i in indices) for _, indices in partitions
    ) == reference_differencing(sizes, count)
    assert sorted(i for _, indices in partitions for i in indices) == list(range(60))


def test_max_padding_limits_window_count():
    assert [len(window) for window in fill_windows([6, 6, 6], 10, max_padding=0.5)] == [
        1,
        1,
        1,
    ]
    assert len(list(fill_windows([6, 6, 6], 10, max_padding=0.1))) == 2


@pytest.mark.parametrize("longest", [1, 40, 64, 65, 400])
def test_windows_contain_each_token_once_within_padding_limit(longest):
    rng = random.Random(longest)
    lengths = [rng.randint(longest // 2 or 1, longest) for _ in range(500)]
    windows = list(fill_windows(lengths, 64, 0.01))
    packed = [
        (doc_index, start + i)
        for window in windows
        for doc_index, start, length in window
        for i in range(length)
    ]
    assert sorted(packed) == [
        (doc_index, i)
        for doc_index, length in enumerate(lengths)
        for i in range(length)
    ]
    assert max(sum(piece.length for piece in window) for window in windows) <= 64
    assert len(windows) <= sum(lengths) / 64 / 0.99 + 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED_WORDS", 50)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    fragments = [
        *"aZÉß9.#~ \n\t\x0b\x1c\x85\xa0İΣ\U0001f600\N{COMBINING ACUTE ACCENT}",
        " ",
        "'s",
        "<|endoftext|>",
    ]
    encoder = token_ids.Encoder(tokenizer)
    assert encoder._by_word == name.startswith("word")
    for text in (
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)
    ):
        expected = token_ids.ids_to_bytes(
            tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert encoder.encode([text.encode()] * 2) == [expected] * 2


def test_packs_entire_corpus_within_padding_limit(spark, small_tables):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    docs = stored(small_tables, "documents")
    tokens_by_doc = {
        row["doc_id"]: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        for row in docs
    }
    pieces = packed_pieces(spark, small_tables).collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids.ids_to_bytes(tokens[piece.start : piece.start + piece.length])
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length

    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() >= 0.99 * 2048 * len(sequence_lengths)


def test_packs_all_edge_case_rows(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    actual = defaultdict(bytes)
    for doc_id, text, *_ in EDGE_CASE_DOCUMENTS:
        expected[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    for piece in sequence_pieces(
        pack_sequences(edge_case_documents(spark), tokenizer_file(), end_id=1)
    ).collect():
        actual[piece.doc_id] += piece.ids
    assert {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in actual.items()
    } == expected
    assert actual[1] == actual[2] == token_ids.ids_to_bytes([1])
    assert pack_sequences(documents(spark, []), tokenizer_file(), end_id=1).count() == 0
