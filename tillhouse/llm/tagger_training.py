"""Train the BiLSTM-CRF character tagger on labelled spans, using CRF loss and backpropagation through time."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    length,
    lit,
    pmod,
    substr,
    transform,
    xxhash64,
)

from tillhouse.llm.corpus import bounded_sample, null_to_empty
from tillhouse.llm.optimizer import Adam
from tillhouse.llm.tagger import (
    BLANK,
    EMBEDDING,
    HIDDEN,
    OTHER_LETTER,
    SYMBOLS,
    Tagger,
    stack_bidirectional,
    encode_symbols,
)

WINDOW, BATCH = 80, 48


def train_tagger(
    labelled_df: DataFrame,
    kinds: Sequence[str],
    max_windows: int = 12_000,
    steps: int = 400,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on ``text`` and ``spans``; each span has a ``kind`` and code point offsets ``start`` and ``end``.

    Spark extracts a window around every span plus one extra window per text. The model is fitted in numpy on
    a deterministic sample of at most ``max_windows``. Null spans and spans of other kinds are left untagged.
    """
    windows = _sample_training_windows(labelled_df, max_windows, seed)
    symbols = np.full((WINDOW, len(windows) + 1), BLANK, np.uint8)
    tags = np.zeros_like(symbols)
    for window_idx, (text, offset, spans) in enumerate(windows):
        symbols[: len(text), window_idx] = encode_symbols(text)
        for span in spans or ():
            if span.kind in kinds:
                tags[max(span.start - offset, 0) : span.end - offset, window_idx] = (
                    kinds.index(span.kind) + 1
                )

    rng = np.random.default_rng(seed)
    tagger = init_tagger(kinds, rng)
    # Letters share one base embedding and digits another, so the model generalises within each character class.
    shapes = np.array([_character_shape(symbol) for symbol in range(SYMBOLS)])
    embedding_params = {
        "shape": tagger.embeddings.copy(),
        "own": np.zeros_like(tagger.embeddings),
    }
    model_params = {
        name: getattr(tagger, name)
        for name in ("gates", "emissions", "tag_bias", "transitions")
    }
    optimizer = Adam(model_params | embedding_params, rate=0.02, steps=steps)
    for _ in range(steps):
        tagger.embeddings[:] = (
            embedding_params["shape"][shapes] + 0.1 * embedding_params["own"]
        )
        batch = rng.integers(symbols.shape[1], size=BATCH)
        _, grads = loss_and_gradients(tagger, symbols[:, batch], tags[:, batch])
        clip_divisor = max(
            1.0, sum(float(np.square(grad).sum()) for grad in grads.values()) ** 0.5
        )
        grads["own"], grads["shape"] = grads.pop("embeddings"), np.zeros_like(
            tagger.embeddings
        )
        np.add.at(grads["shape"], shapes, grads["own"])
        optimizer.step({name: grad / clip_divisor for name, grad in grads.items()})
    return tagger


def init_tagger(
    kinds: Sequence[str], rng: np.random.Generator, dtype: type = np.float32
) -> Tagger:
    """Initialise a tagger with small random weights, input and output gate biases of 0.5 and a high forget bias."""
    num_tags = len(kinds) + 1
    gates = rng.normal(0, 0.07, (2, 4 * HIDDEN, HIDDEN + EMBEDDING + 1))
    gates[:, 3 * HIDDEN :] *= 3
    gates[:, :, -1] = np.repeat([0.5, 0.8, 0.5, 0.0], HIDDEN)
    embeddings = rng.normal(0, 1, (SYMBOLS, EMBEDDING))
    emissions = rng.normal(0, 0.3, (2, num_tags, HIDDEN))
    weights = (embeddings, gates, emissions, 2 * np.eye(num_tags)[0], np.eye(num_tags))
    return Tagger(tuple(kinds), *(weight.astype(dtype) for weight in weights))


def loss_and_gradients(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, dict[str, np.ndarray]]:
    """Return the negative log-likelihood of ``tags``, shaped (time, window), and its gradient for each parameter."""
    trace = []
    loss, d_scores, d_transitions = _crf_gradients(
        tagger.tag_scores(symbols, trace), tagger.transitions, tags
    )
    inputs, gates, cells, hidden = map(np.stack, zip(*trace))
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    d_outputs = stack_bidirectional(d_scores)
    d_hidden_from_scores = tagger.emissions.transpose(0, 2, 1) @ d_outputs

    # Local derivatives of the cell or hidden state with respect to each gate; zero where the gate is clipped.
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    gate_min = np.repeat([0, 0, 0, -1], HIDDEN).astype(gates.dtype)[:, None]
    d_gates = np.concatenate(
        [candidate, prev_cells, cells.clip(-1, 1), input_gate], axis=2
    ) * ((gates > gate_min) & (gates < 1))
    dh_dc = output_gate * (np.abs(cells) < 1)
    gate_weights_t = tagger.gates.transpose(0, 2, 1).copy()
    d_inputs = np.empty_like(inputs)
    d_cell = np.zeros_like(cells[0])
    d_hidden_next = 0
    for t in reversed(range(len(symbols))):
        d_hidden = d_hidden_from_scores[t] + d_hidden_next
        d_cell += d_hidden * dh_dc[t]
        d_gates[t] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
        d_hidden_next = np.matmul(gate_weights_t, d_gates[t], out=d_inputs[t])[
            :, :HIDDEN
        ]
        d_cell *= forget_gate[t]

    symbol_ids = stack_bidirectional(symbols).ravel()
    d_embeddings = [
        np.bincount(symbol_ids, d_inputs[:, :, HIDDEN + dim].ravel(), SYMBOLS)
        for dim in range(EMBEDDING)
    ]
    return loss, {
        "embeddings": np.stack(d_embeddings, axis=1),
        "gates": (d_gates @ inputs.transpose(0, 1, 3, 2)).sum(axis=0),
        "emissions": (d_outputs @ hidden.transpose(0, 1, 3, 2)).sum(axis=0),
        "tag_bias": d_scores.sum(axis=(0, 2)),
        "transitions": d_transitions,
    }


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple:
    """Return the loss and gradients (expected minus observed tag and transition counts) via scaled forward-backward."""
    shifted = scores.astype(np.float64) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for t in range(len(scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_scores /= scales
    for t in reversed(range(len(scores) - 1)):
        backward[t] = exp_transitions @ (exp_scores[t + 1] * backward[t + 1])

    def sum_adjacent_pairs(source: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.tensordot(source[:-1], target[1:], axes=([0, 2], [0, 2]))

    one_hot_tags = np.eye(len(exp_transitions))[tags].transpose(0, 2, 1)
    transition_counts = sum_adjacent_pairs(one_hot_tags, one_hot_tags)
    loss = (
        np.log(scales).sum()
        - (one_hot_tags * shifted).sum()
        - (transition_counts * transitions).sum()
    )
    d_scores = (forward * backward - one_hot_tags).astype(scores.dtype)
    return (
        float(loss),
        d_scores,
        exp_transitions * sum_adjacent_pairs(forward, exp_scores * backward)
        - transition_counts,
    )


def _character_shape(symbol: int) -> int:
    if symbol == OTHER_LETTER or chr(symbol).isalpha():
        return ord("a")
    return (
        ord("0")
        if chr(symbol).isdigit()
        else ord(" ") if chr(symbol).isspace() else symbol
    )


def _sample_training_windows(
    labelled_df: DataFrame, max_windows: int, seed: int
) -> list:
    """Collect a sample of windows, each with its text, start offset and overlapping spans."""
    text, offset = col("text"), col("first")
    random_position = pmod(xxhash64(text, lit(seed)), length(text) + 1)
    midpoints = transform(
        col("spans"), lambda span: floor((span["start"] + span["end"]) / 2)
    )
    df = labelled_df.select(null_to_empty().alias("text"), "spans")
    df = df.withColumn(
        "middle", explode(array_append(coalesce(midpoints, array()), random_position))
    )
    left_context = (
        pmod(xxhash64("middle", length(text), lit(seed)), lit(WINDOW // 2))
        + WINDOW // 4
    )
    windows_df = df.withColumn(
        "first", greatest(col("middle") - left_context, lit(0)).cast("int")
    ).select(
        substr(text, offset + 1, lit(WINDOW)).alias("text"),
        "first",
        F.filter(
            "spans",
            lambda span: (span["end"] > offset) & (span["start"] < offset + WINDOW),
        ).alias("spans"),
    )
    return bounded_sample(
        windows_df, xxhash64(text, offset, lit(seed)), max_windows, "spans"
    ).collect()
