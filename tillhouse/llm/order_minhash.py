"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019), with banded alignment to verify candidates."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

# Odd 64-bit constant for multiplicative hashing: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
ALIGNED_ROWS = 1024
INITIAL_BAND_WIDTH = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and candidate generation.

    A text is represented as a sequence of k-mers: runs of ``k`` lowercased words, or all its words if it
    has fewer. Two texts are similar if matches make up at least ``threshold`` of the columns in their best
    alignment. This equals Jaccard similarity when k-mer order is preserved, and is lower when passages move.

    A sketch has ``keys`` keys. Each combines the ``samples`` smallest k-mers under one hash function, in text
    order. With the defaults, a pair exactly at the threshold shares no key with probability about 1 in 40,000.
    """

    k: int = 5
    threshold: float = 0.8
    samples: int = 4
    keys: int = 20

    def kmers(self, hashed_words: bytes) -> np.ndarray:
        """Return the hash of each k-mer, in text order."""
        words = (
            np.frombuffer(hashed_words, "<u4").astype(np.uint64)
            if hashed_words
            else np.zeros(1, np.uint64)
        )
        num_kmers = max(len(words) - self.k + 1, 1)
        kmers = words[:num_kmers] * HASH_MULTIPLIER
        for offset in range(1, min(self.k, len(words))):
            kmers = (kmers + words[offset : offset + num_kmers]) * HASH_MULTIPLIER
        return kmers

    def sketch(self, text: str) -> tuple[bytes, int, np.ndarray]:
        """Return a digest of the text's words, its k-mer count and its sketch keys."""
        hashed_words = hash_words(text)
        kmers = labelled(self.kmers(hashed_words))
        num_samples = min(self.samples, len(kmers))
        multipliers = _mix_bits(np.arange(1, self.keys + 1, dtype=np.uint64)) | 1
        # Compute fewer keys per batch for very long texts to bound memory use.
        batch_size = max(1, 2**20 // len(kmers))
        positions = [
            np.argpartition(
                multipliers[start : start + batch_size, None] * kmers, num_samples - 1
            )[:, :num_samples].copy()
            for start in range(0, self.keys, batch_size)
        ]
        keys = multipliers
        for sample in kmers[np.sort(np.concatenate(positions))].T:
            keys = keys * HASH_MULTIPLIER + sample
        return xxhash.xxh3_128_digest(hashed_words), len(kmers), keys.view(np.int64)

    def matches_needed(self, total_kmers):
        """Return the number of matches two texts need to reach the threshold, given their combined k-mer count."""
        return np.ceil(
            total_kmers * self.threshold / (1 + self.threshold) - 1e-9
        ).astype(np.int64)

    def aligns(self, one: np.ndarray, other: np.ndarray) -> bool:
        """Check whether two k-mer sequences are similar, widening the band until it covers every qualifying alignment."""
        min_matches = int(self.matches_needed(len(one) + len(other)))
        max_band_width = max(len(one), len(other)) - min_matches
        band_width = abs(len(one) - len(other)) + INITIAL_BAND_WIDTH
        while (
            count_banded_matches(one, other, min(band_width, max_band_width))
            < min_matches
        ):
            if band_width >= max_band_width:
                return False
            band_width *= 8
        return True

    def links(
        self, texts: Sequence[bytes], labels: Sequence[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield edges linking each label to the first label in its connected component of similar texts.

        Texts that share a label belong to the same component. Members are compared only with unassigned
        texts, so a group of near duplicates costs about one alignment per text. Shared k-mer counts
        prune most other pairs before alignment.
        """
        kmers, labels = [self.kmers(hashed_words) for hashed_words in texts], np.array(
            labels
        )
        sizes = np.array([len(sequence) for sequence in kmers])
        _, kmer_ids, doc_freqs = np.unique(
            np.concatenate(list(map(labelled, kmers))),
            return_inverse=True,
            return_counts=True,
        )
        shared_ids = [
            ids[doc_freqs[ids] > 1] for ids in np.split(kmer_ids, np.cumsum(sizes)[:-1])
        ]
        max_matches = np.array([len(ids) for ids in shared_ids])
        unassigned = np.ones(len(texts), bool)
        in_member = np.zeros(len(doc_freqs), bool)

        def assign_texts(label: int) -> list[int]:
            indices = np.flatnonzero(unassigned & (labels == label))
            unassigned[indices] = False
            return indices.tolist()

        for root_label in labels.tolist():
            frontier = assign_texts(root_label)
            while frontier and unassigned.any():
                member = frontier.pop()
                min_matches = self.matches_needed(sizes + sizes[member])
                in_member[shared_ids[member]] = True
                for other in np.flatnonzero(
                    unassigned
                    & (np.minimum(max_matches, max_matches[member]) >= min_matches)
                ).tolist():
                    is_candidate = (
                        unassigned[other]
                        and np.count_nonzero(in_member[shared_ids[other]])
                        >= min_matches[other]
                    )
                    if is_candidate and self.aligns(kmers[member], kmers[other]):
                        frontier += assign_texts(labels[other])
                        yield int(labels[other]), root_label
                in_member[shared_ids[member]] = False


def hash_words(text: str) -> bytes:
    """Return the concatenated 4-byte hashes of the lowercased words."""
    return np.fromiter(
        map(xxhash.xxh32_intdigest, text.lower().encode().split()), "<u4"
    ).tobytes()


def labelled(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence index so that repeated k-mers are counted separately."""
    order = np.argsort(kmers, kind="stable")
    positions = np.arange(len(kmers), dtype=np.uint64)
    sorted_kmers = kmers[order]
    occurrence_idx = np.empty_like(kmers)
    occurrence_idx[order] = positions - np.maximum.accumulate(
        positions * np.append(True, sorted_kmers[1:] != sorted_kmers[:-1])
    )
    return _mix_bits(kmers + occurrence_idx)


def count_banded_matches(rows: np.ndarray, columns: np.ndarray, band_width: int) -> int:
    """Count the matches in an alignment at least as good as any within ``band_width`` of the diagonal.

    Each row of the dynamic programming table is a bit vector, with a zero in each column where the match
    count increases (Hyyrö, 2004). Rows are processed in blocks, and the band shifts right between blocks.
    """
    prefix_matches, state, left, right = 0, 0, 0, 0
    for block_start in range(
        0, min(len(rows), len(columns) + band_width), ALIGNED_ROWS
    ):
        block = rows[block_start : block_start + ALIGNED_ROWS]
        dropped = max(0, block_start - band_width) - left
        added = min(len(columns), block_start + len(block) + band_width) - right
        state |= ((1 << added) - 1) << (right - left)
        prefix_matches += dropped - (state & ((1 << dropped) - 1)).bit_count()
        state = state >> dropped
        left = left + dropped
        right = right + added
        band_mask = (1 << (right - left)) - 1
        match_masks = dict.fromkeys(block.tolist(), 0)
        for position, kmer in enumerate(columns[left:right].tolist()):
            if kmer in match_masks:
                match_masks[kmer] |= 1 << position
        for kmer in block.tolist():
            if matches := state & match_masks[kmer]:
                state = ((state + matches) | (state - matches)) & band_mask
    return prefix_matches + right - left - state.bit_count()


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> 32)) * HASH_MULTIPLIER
    return values ^ (values >> 32)
