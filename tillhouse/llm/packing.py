"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Each task tokenizes its documents once and packs them in pools with a bounded token count. A pool of
a thousand windows is large enough to meet the padding limit, so nothing is shuffled or persisted,
and a failed task can simply be retried.
"""

import math
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    monotonically_increasing_id,
    substr,
)

from tillhouse.llm.corpus import null_to_empty
from tillhouse.llm.differencing import partition_balanced
from tillhouse.llm.tasks import iter_batches, map_rows
from tillhouse.llm.token_ids import ID_BYTES, Encoder, encoder_for, ids_to_bytes

POOL_WINDOWS = 1000
SEQUENCE_SCHEMA = "ids binary, pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>"


class Piece(NamedTuple):
    """A slice of ``length`` tokens at offset ``start`` in a document, which is identified by its pool index."""

    document: int
    start: int
    length: int


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, up to ``capacity`` unpadded ``ids``, and their source ``pieces``.

    Each document is encoded with the ``tokenizers`` file and terminated by ``end_id``. Token ids are
    little-endian uint32. Sequence ids are unique but not consecutive. See ``fill_windows`` for how
    documents are split.

    Null or empty text encodes to just ``end_id``. All rows are packed, including those with null or
    duplicate ids. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "The capacity must be positive, and the padding a share below 1"
        )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for pool in _tokenize_into_pools(
            rows,
            encoder_for(tokenizer_bc.value),
            ids_to_bytes([end_id]),
            POOL_WINDOWS * capacity,
        ):
            windows = fill_windows(
                [len(ids) // ID_BYTES for _, ids in pool], capacity, max_padding
            )
            for window in sorted(windows, key=min):
                yield _build_sequence(window, pool)

    packed_df = map_rows(
        docs.select("doc_id", null_to_empty().cast("binary").alias("text")),
        pack_partition,
        SEQUENCE_SCHEMA,
    )
    return packed_df.select(monotonically_increasing_id().alias("sequence_id"), "*")


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its document and sequence offsets, ``ids`` and their CRC-32."""
    ids = substr(
        "ids",
        (col("offset") * ID_BYTES + 1).cast("int"),
        (col("length") * ID_BYTES).cast("int"),
    )
    pieces_df = sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", ids
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def fill_windows(
    lengths: list[int], capacity: int, max_padding: float
) -> Iterator[list[Piece]]:
    """Pack documents with the given lengths into balanced windows.

    Long documents are first split into full windows. For the remainders, the window count starts at its
    lower bound and increases whenever a window overflows. Once another window would exceed ``max_padding``,
    the overflow is trimmed instead and rebalanced together with the pieces of all underfilled windows.
    """
    pending, window_budget = [], max(
        math.ceil(sum(lengths) / capacity),
        int(sum(lengths) / capacity / (1 - max_padding)),
    )
    for doc_idx, length in enumerate(lengths):
        full_windows, remainder = divmod(length, capacity)
        yield from (
            [Piece(doc_idx, window * capacity, capacity)]
            for window in range(full_windows)
        )
        window_budget -= full_windows
        if remainder:
            pending.append(Piece(doc_idx, length - remainder, remainder))

    num_windows = math.ceil(sum(piece.length for piece in pending) / capacity)
    while pending:
        bins = partition_balanced([piece.length for piece in pending], num_windows)
        overflow = sum(max(0, total - capacity) for total, _ in bins)
        if overflow and num_windows < window_budget:
            num_windows = min(
                window_budget, num_windows + math.ceil(overflow / capacity)
            )
            continue
        windows, pending = [
            (total, [pending[i] for i in indices]) for total, indices in bins
        ], []
        for total, window in windows:
            if overflow and total < capacity:
                pending += window
            else:
                pending += _trim(window, total - capacity)
                num_windows = num_windows - 1
                window_budget = window_budget - 1
                yield window


def _trim(window: list[Piece], excess: int) -> list[Piece]:
    """Remove ``excess`` tokens from the end of the window in place and return them as pieces."""
    removed = []
    while excess > 0:
        doc_idx, start, length = window.pop()
        retained_length = max(0, length - excess)
        if retained_length:
            window.append(Piece(doc_idx, start, retained_length))
        removed.append(
            Piece(doc_idx, start + retained_length, length - retained_length)
        )
        excess -= length - retained_length
    return removed


def _tokenize_into_pools(
    rows: Iterable[tuple], encoder: Encoder, eos_bytes: bytes, pool_tokens: int
) -> Iterator[list[tuple]]:
    pool, num_tokens = [], 0
    for batch in iter_batches(rows, 512):
        doc_ids, texts = zip(*batch)
        for doc_id, ids in zip(doc_ids, encoder.encode(texts)):
            pool.append((doc_id, ids + eos_bytes))
            num_tokens += len(ids) // ID_BYTES + 1
            if num_tokens >= pool_tokens:
                yield pool
                pool, num_tokens = [], 0
    yield pool


def _build_sequence(
    window: list[Piece], pool: list[tuple]
) -> tuple[bytes, list[tuple]]:
    buffer, pieces = bytearray(), []
    for doc_idx, start, length in sorted(window):
        doc_id, ids = pool[doc_idx]
        pieces.append(
            (doc_id, start, length, len(ids) // ID_BYTES, len(buffer) // ID_BYTES)
        )
        buffer += ids[start * ID_BYTES : (start + length) * ID_BYTES]
    return bytes(buffer), pieces
