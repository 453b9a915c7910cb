"""A character-level BiLSTM-CRF tagger (Lample et al., NAACL 2016), implemented in NumPy.

Gates use hard sigmoid and cells use hard tanh, because clipping costs a tenth as much as an exponential
and the network runs on every character in the corpus. Arrays have shape (time, direction, unit, window),
so each time step is a single matrix multiplication over both directions for a batch of windows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

EMBEDDING, HIDDEN = 8, 16
# Each ASCII character has its own symbol id. Other characters are mapped by character class.
OTHER_LETTER, OTHER_SIGN, SYMBOLS = 128, 129, 130
BLANK = ord("\n")
OUTSIDE_TAG = 0
FORCED_TAG_SCORE = 1e4
# Adjacent windows overlap by 2 * MARGIN. Each character is scored by the window whose core contains it.
CORE, MARGIN = 448, 32
WINDOWS_PER_BATCH = 768

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Tagger:
    """Sequence tagger for the given span ``kinds``. Tag 0 is outside any span; tag ``n`` marks the ``n``-th kind."""

    kinds: tuple[str, ...]
    embeddings: np.ndarray
    gates: np.ndarray
    emissions: np.ndarray
    tag_bias: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the (kind, start, end) spans of each text, independently of the other texts in the batch.

        Scores from overlapping windows are merged before decoding a single best path over the full text,
        so windows cannot produce conflicting tags and a span can cross any number of windows.
        """
        # Pad each text so that it starts on a core boundary and is at least MARGIN away from adjacent texts.
        padded = [
            text.ljust(-(-(len(text) + MARGIN) // CORE) * CORE, chr(BLANK))
            for text in texts
        ]
        offsets = np.cumsum([0, *map(len, padded)])
        symbols = np.pad(encode_symbols("".join(padded)), MARGIN, constant_values=BLANK)
        windows = np.lib.stride_tricks.sliding_window_view(symbols, CORE + 2 * MARGIN)[
            ::CORE
        ]
        scores = np.empty((len(self.kinds) + 1, len(windows), CORE), np.float32)
        for batch in np.array_split(
            np.arange(len(windows)), -(-len(windows) // WINDOWS_PER_BATCH)
        ):
            scores[:, batch] = self.tag_scores(windows[batch].T)[
                MARGIN:-MARGIN
            ].transpose(1, 2, 0)
        scores = scores.reshape(len(scores), -1)
        for text, start, end in zip(texts, offsets, offsets[1:]):
            scores[OUTSIDE_TAG, start + len(text) : end] = FORCED_TAG_SCORE

        tags = viterbi_decode(scores, self.transitions)
        spans_by_text = [[] for _ in texts]
        boundaries = np.flatnonzero(np.diff(tags, prepend=np.int8(OUTSIDE_TAG)))
        for start, end, text in zip(
            boundaries,
            boundaries[1:],
            np.searchsorted(offsets, boundaries, "right") - 1,
        ):
            if tags[start] != OUTSIDE_TAG:
                spans_by_text[text].append(
                    (
                        self.kinds[tags[start] - 1],
                        int(start - offsets[text]),
                        int(end - offsets[text]),
                    )
                )
        return spans_by_text

    def tag_scores(self, symbols: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Compute (time, tag, window) emission scores from (time, window) symbols. ``trace`` collects each step's state."""
        scores = np.empty(
            (len(symbols), 2, len(self.tag_bias), symbols.shape[1]), self.gates.dtype
        )
        for step, (inputs, gates, cells, hidden) in enumerate(self._steps(symbols)):
            np.matmul(self.emissions, hidden, out=scores[step])
            if trace is not None:
                trace.append((inputs.copy(), gates.copy(), cells.copy(), hidden.copy()))
        return scores[:, 0] + scores[::-1, 1] + self.tag_bias[:, None]

    def _steps(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        num_windows = symbols.shape[1]
        dtype = self.gates.dtype
        # Each step's input concatenates the previous hidden state, the character embedding and a constant 1 for the bias.
        inputs = np.ones((2, HIDDEN + EMBEDDING + 1, num_windows), dtype)
        gates = np.empty((2, 4 * HIDDEN, num_windows), dtype)
        cells, hidden, cell_update = np.zeros((3, 2, HIDDEN, num_windows), dtype)
        sigmoid_gates, (input_gate, forget_gate, output_gate, candidate) = gates[
            :, : 3 * HIDDEN
        ], np.split(gates, 4, axis=1)
        for step_symbols in stack_bidirectional(symbols):
            inputs[:, :HIDDEN] = hidden
            inputs[:, HIDDEN:-1] = self.embeddings.take(step_symbols, axis=0).transpose(
                0, 2, 1
            )
            np.matmul(self.gates, inputs, out=gates)
            sigmoid_gates.clip(0, 1, out=sigmoid_gates)
            candidate.clip(-1, 1, out=candidate)
            cells *= forget_gate
            cells += np.multiply(input_gate, candidate, out=cell_update)
            cells.clip(-1, 1, out=hidden)
            hidden *= output_gate
            yield inputs, gates, cells, hidden


def stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    """Stack a time-major array and its reverse along a new direction axis."""
    return np.stack([sequence, sequence[::-1]], axis=1)


def encode_symbols(text: str) -> np.ndarray:
    """Encode the text as one symbol id per code point."""
    return _symbol_table().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path for (tag, character) scores, starting and ending in the outside state.

    A character can only be in a span if some range containing it could gain more than the transition cost
    of entering and leaving a span. Pruning all other characters splits the text into short segments,
    which are decoded as a batch without changing the result.
    """
    relative = transitions - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    max_inside_transition = relative[1:, 1:].max()
    boundary_cost = (
        max_inside_transition
        - relative[OUTSIDE_TAG, 1:].max()
        - relative[1:, OUTSIDE_TAG].max()
    )
    gains = np.append(
        0,
        np.cumsum(
            scores[1:].max(axis=0) - scores[OUTSIDE_TAG] + max_inside_transition,
            dtype=np.float64,
        ),
    )
    is_candidate = (
        np.maximum.accumulate(gains[:0:-1])[::-1] - np.minimum.accumulate(gains[:-1])
        >= boundary_cost - 0.01
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    longest_first = np.argsort(starts - ends)
    starts, lengths = starts[longest_first], (ends - starts)[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    best_scores = np.full((len(scores), len(starts)), -np.inf)
    backpointers = []
    best_scores[OUTSIDE_TAG] = 0
    for step, num_active in enumerate(active_counts):
        path_scores = best_scores[:, None, :num_active] + transitions[:, :, None]
        backpointers.append(path_scores.argmax(axis=0).astype(np.int8))
        best_scores[:, :num_active] = (
            path_scores.max(axis=0) + scores[:, starts[:num_active] + step]
        )
    tags = np.zeros(scores.shape[1], np.int8)
    current_tags = (best_scores + transitions[:, [OUTSIDE_TAG]]).argmax(axis=0)
    for step in reversed(range(len(active_counts))):
        num_active = active_counts[step]
        tags[starts[:num_active] + step] = current_tags[:num_active]
        current_tags[:num_active] = backpointers[step][
            current_tags[:num_active], np.arange(num_active)
        ]
    return tags


@cache
def _symbol_table() -> np.ndarray:
    non_ascii_chars = map(chr, range(128, 2**16))
    classes = (
        OTHER_LETTER if char.isalpha() else ord(" ") if char.isspace() else OTHER_SIGN
        for char in non_ascii_chars
    )
    return np.array([*range(128), *classes], np.uint8)
