"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

Abusive text often names identity groups, so a naive classifier learns to flag any mention of them. Here
each labelled sentence with an identity term is also scored with another term substituted, and the
loss penalises the difference. The model is a logistic regression on words and word stems with non-negative
weights. Clean text matches some features by chance, which a length penalty offsets.
Sliding windows are scored too, so that a long text's penalty doesn't mask an abusive passage.
"""

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    explode,
    greatest,
    lit,
    log,
    map_from_entries,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import bounded_sample, null_to_empty
from tillhouse.llm.optimizer import Adam
from tillhouse.llm.tasks import python_column
from tillhouse.sources.scratch import materialize, scratch_scope

# Groups of interchangeable terms. Each ends with neutral words that name no protected group.
IDENTITY_TERMS = (
    "gay lesbian bisexual transgender queer straight male female muslim jewish christian hindu buddhist sikh atheist"
    " black white asian african arab latino mexican chinese indian disabled deaf blind elderly local tall".split(),
    "gays lesbians women men muslims jews christians hindus buddhists sikhs atheists asians africans arabs latinos"
    " mexicans indians immigrants refugees neighbours people".split(),
    "woman man girl boy jew immigrant refugee neighbour person".split(),
)
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Feature selection thresholds: the toxic-to-clean frequency ratio and the log-likelihood ratio.
MIN_ODDS_RATIO, MIN_EVIDENCE = 5.0, 8.0
SPARSITY, SHRINKAGE, STEPS = 0.3, 0.1, 400
# Class weight: toxic examples are rare, and a false negative costs more than a false positive.
TOXIC_WEIGHT = 4.0
# The length penalty grows with the square root of the distinct word count up to this value, then linearly.
LONG_TEXT = 1000
# Minimum window size in words. Sizes double up to the length of the text.
SHORTEST_WINDOW = 64

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Word and stem weights, plus a length weight that offsets chance matches in longer texts."""

    weights: Mapping[str, float]
    length_weight: float
    bias: float

    def scores(self, texts: Iterable[str]) -> Iterator[float]:
        """Yield each text's toxicity probability: the maximum over the full text and its sliding windows."""
        prefixes = {feature[: STEM_LENGTHS[0]] for feature in self.weights}
        get_weight = lru_cache(None)(
            lambda word: sum(
                self.weights.get(feature, 0.0) for feature in _word_features(word)
            )
        )
        for text in texts:
            words = _WORD.findall(text.lower())
            distinct = set(words)
            candidates = (
                word for word in distinct if word[: STEM_LENGTHS[0]] in prefixes
            )
            matches = {
                word: weight for word in candidates if (weight := get_weight(word))
            }
            max_logit = self._logit(math.fsum(matches.values()), len(distinct))
            for window, evidence in _window_evidence(words, matches):
                # The length penalty can only lower a logit, so most windows can skip the distinct word count.
                if evidence + self.bias > max_logit:
                    max_logit = max(
                        max_logit, self._logit(evidence, len(set(words[window])))
                    )
            yield float(_logistic(max_logit))

    def _logit(self, evidence: float, num_distinct_words: int) -> float:
        return (
            evidence
            + self.length_weight * _length_feature(num_distinct_words)
            + self.bias
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 20_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Fit on a deterministic sample of at most ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Spark counts the sample's words and selects up to ``max_features``; only their counts reach the driver.
    Null labels and ids are ignored, conflicting labels resolve to toxic, and documents are deduplicated
    by id. With no toxic examples, every text scores below 0.5.
    """
    spark = docs.sparkSession
    labels_by_doc = (
        labels.select("doc_id", col("toxic").cast("int")).dropna().groupBy("doc_id")
    )
    sampled_labels_df = bounded_sample(
        labels_by_doc.agg(F.max("toxic").alias("toxic")),
        xxhash64("doc_id"),
        max_examples,
        "doc_id",
    )
    labelled_df = docs.select("doc_id", null_to_empty().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    with scratch_scope():
        sample_df = materialize(
            labelled_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
        features = _select_features(sample_df, max_features)
        encode = partial(
            _encode_example,
            {feature: idx for idx, feature in enumerate(features)},
            identity_terms,
        )
        return_type = "struct<words int, counts map<int, int>, changes array<array<struct<feature int, by int>>>>"
        encoded = python_column(
            spark, partial(map, encode), return_type, col("text")
        ).alias("encoded")
        encoded = materialize(
            sample_df.select("doc_id", "toxic", encoded).select(
                "doc_id", "toxic", "encoded.*"
            )
        )
        examples = encoded.drop("changes").toArrow().sort_by("doc_id")
        # Aggregate identical feature deltas, leaving only a few rows per pair of terms.
        deltas_df = (
            encoded.select(explode("changes").alias("change"))
            .groupBy("change")
            .count()
            .orderBy("change")
        )
        swaps = deltas_df.select(
            map_from_entries("change").alias("counts"), "count"
        ).toArrow()
    *weights, length_weight, bias = _fit_weights(
        examples, swaps, len(features), counterfactual_weight
    ).tolist()
    return ToxicityModel(
        {name: weight for name, weight in zip(features, weights) if weight},
        length_weight,
        bias,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, replacing any existing column of that name.

    The score depends only on the text, so invalid ids and duplicate rows don't affect it. Null and empty
    texts get the baseline score, and an empty input gives an empty result.
    """
    return docs.withColumn("score", _score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    return python_column(docs.sparkSession, model.scores, "double", null_to_empty())


def _distinct_words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def _word_features(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length < len(word)),
    ]


def _length_feature(num_distinct_words: int | np.ndarray) -> np.ndarray:
    ratio = num_distinct_words / LONG_TEXT
    return np.maximum(np.sqrt(ratio), ratio)


def _window_evidence(
    words: Sequence[str], matches: Mapping[str, float]
) -> Iterator[tuple[slice, float]]:
    """Yield each window containing a match, with its adjusted weight sum. Windows of the same size overlap by half.

    The more windows a text has, the more likely chance matches are to cluster in one. To correct for multiple
    comparisons, a window's odds are divided by the number of windows of its size.
    """
    positions = (
        [pos for pos, word in enumerate(words) if word in matches] if matches else []
    )
    size = SHORTEST_WINDOW
    while positions and size < len(words):
        stride, last_start = size // 2, len(words) - size
        buckets, correction = {pos // stride for pos in positions}, math.log(
            math.ceil(last_start / stride) + 1
        )
        for start in {
            min(max(bucket - shift, 0) * stride, last_start)
            for bucket in buckets
            for shift in (0, 1)
        }:
            matched_words = {
                words[pos]
                for pos in positions[
                    bisect_left(positions, start) : bisect_left(positions, start + size)
                ]
            }
            yield slice(start, start + size), math.fsum(
                map(matches.get, matched_words)
            ) - correction
        size *= 2


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _select_features(sample_df: DataFrame, max_features: int) -> list[str]:
    """Select the words and stems most associated with toxic texts, by log-likelihood ratio."""
    spark = sample_df.sparkSession
    toxic = col("toxic")
    clean = col("clean")
    distinct_words = python_column(
        spark,
        lambda texts: (list(_distinct_words(text)) for text in texts),
        "array<string>",
        col("text"),
    )
    words_df = sample_df.select("toxic", distinct_words.alias("words")).select(
        "toxic", explode("words").alias("word")
    )
    word_counts_df = materialize(
        words_df.groupBy("word").agg(
            F.sum(toxic).alias("toxic"), F.sum(1 - toxic).alias("clean")
        )
    )
    total_toxic, total_clean = (
        (total or 0) + 1
        for total in word_counts_df.agg(F.sum(toxic), F.sum(clean)).first()
    )

    stems = (
        when(F.length("word") > n, concat(substring("word", 1, n), lit("*")))
        for n in STEM_LENGTHS
    )
    features_df = word_counts_df.select(
        explode(array("word", *stems)).alias("feature"), toxic, clean
    ).dropna()
    counts_df = features_df.groupBy("feature").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    expected_rate = (toxic + clean) / (total_toxic + total_clean)
    llr = sum(
        observed * log(greatest(observed, lit(1)) / (expected_rate * total))
        for observed, total in ((toxic, total_toxic), (clean, total_clean))
    )
    candidates_df = counts_df.filter(
        (toxic / total_toxic >= MIN_ODDS_RATIO * clean / total_clean)
        & (llr >= MIN_EVIDENCE)
    )
    return sorted(
        row.feature
        for row in candidates_df.orderBy(llr.desc(), "feature").take(max_features)
    )


def _encode_example(
    vocab: Mapping[str, int], identity_terms: Sequence[Sequence[str]], text: str
) -> tuple:
    """Return a text's distinct word count, feature counts, and per-sentence feature deltas for identity term swaps."""

    def count_features(words: set[str]) -> Counter:
        return Counter(
            vocab[feature]
            for word in words
            for feature in _word_features(word)
            if feature in vocab
        )

    words, deltas = _distinct_words(text), []
    for term_group in (
        term_group for term_group in identity_terms if not words.isdisjoint(term_group)
    ):
        for sentence in map(_distinct_words, _SENTENCE.findall(text)):
            for term in sentence.intersection(term_group):
                for replacement in term_group:
                    swapped = sentence - {term} | {replacement}
                    delta = count_features(swapped - sentence)
                    delta.subtract(count_features(sentence - swapped))
                    if any(delta.values()):
                        deltas.append(sorted(delta.items()))
    return len(words), sorted(count_features(words).items()), deltas


def _fit_weights(
    examples: pa.Table, swaps: pa.Table, num_features: int, counterfactual_weight: float
) -> np.ndarray:
    """Fit by projected gradient descent and return the feature weights, length weight and bias, in that order."""
    counts = _SparseRows(examples["counts"], num_features)
    deltas = _SparseRows(swaps["counts"], num_features)
    toxic = examples["toxic"].to_numpy()
    lengths = _length_feature(examples["words"].to_numpy())
    pair_weights = counterfactual_weight * swaps["count"].to_numpy()
    initial_params = np.append(np.zeros(num_features + 1), -2.0)
    params = initial_params.copy()
    optimizer = Adam({"values": params}, rate=0.2, steps=STEPS)
    for _ in range(STEPS):
        weights, (length_weight, bias) = params[:-2], params[-2:]
        scores = _logistic(counts.times(weights) + length_weight * lengths + bias)
        errors = (scores - toxic) * np.where(toxic, TOXIC_WEIGHT, 1)
        grads = (
            counts.summed(errors)
            + deltas.summed(pair_weights * deltas.times(weights))
            + SPARSITY
        )
        optimizer.step(
            {
                "values": np.append(grads, [errors @ lengths, errors.sum()])
                + SHRINKAGE * (params - initial_params)
            }
        )
        np.maximum(weights, 0, out=weights)
        params[-2] = min(params[-2], 0)
    return params


class _SparseRows:
    """A sparse matrix in coordinate (COO) format, built from one column-to-value map per row."""

    def __init__(self, row_maps: pa.ChunkedArray, width: int):
        entries = [
            (row, *entry)
            for row, row_map in enumerate(row_maps.to_pylist())
            for entry in row_map
        ]
        self.rows, self.columns, self.values = (
            np.array(entries, np.int64).reshape(-1, 3).T
        )
        self.height, self.width = len(row_maps), width

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def summed(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.width
        )
