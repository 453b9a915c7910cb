"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., NeurIPS 2016).

Each rule is a labelling function that votes good, votes bad or abstains. Expectation-maximization
estimates each rule's accuracy from agreement between rules alone, and each text is scored by its posterior
probability of being good. Unlike all-must-pass filtering, this lets a strict or noisy rule be outvoted.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, inline, when

from tillhouse.llm.corpus import null_to_empty
from tillhouse.llm.text_signals import text_signals
from tillhouse.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
# Fitting uses one count per vote pattern, so its input is at most 3 ** MAX_RULES rows regardless of corpus size.
MAX_RULES = 12
# Each rule starts with PRIOR_VOTES pseudo-counts at this accuracy, which identifies which latent class is "good".
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes bad or good using SQL predicates on text signals, and abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("length", bad="n_words < 50", good="n_words >= 200"),
    Rule(
        "word_length",
        bad="word_chars < 3 * n_words OR word_chars > 10 * n_words",
        good="word_chars > 4 * n_words AND word_chars < 7 * n_words",
    ),
    Rule("symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"),
    Rule(
        "plain_words",
        bad="n_plain_words < 0.7 * n_words",
        good="n_plain_words > 0.85 * n_words",
    ),
    Rule(
        "function_words",
        bad="n_function_words < 0.03 * n_words",
        good="n_function_words > 0.1 * n_words",
    ),
    Rule(
        "sentence_ends",
        bad="n_ended_lines < 0.5 * n_lines",
        good="n_ended_lines > 0.95 * n_lines",
    ),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a text is good, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Column) -> float | Column:
        """Return the posterior log odds that a text is good, for a single vote pattern or a column of patterns."""
        evidence = (
            votes[rule_idx] * _logit(accuracy)
            for rule_idx, accuracy in enumerate(self.accuracies)
        )
        return sum(evidence, _logit(self.good_share))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    num_rules: int,
    max_iterations: int = 200,
) -> LabelModel:
    """Fit the label model by EM on the text count per vote pattern. Rule accuracies are floored at 0.5 (chance)."""
    model = LabelModel(0.5, (PRIOR_ACCURACY,) * num_rules)
    vote_counts = [
        sum(count for votes, count in pattern_counts.items() if votes[rule_idx])
        for rule_idx in range(num_rules)
    ]
    for _ in range(max_iterations):
        total_good, correct_counts = 0.0, [0.0] * num_rules
        for votes, count in pattern_counts.items():
            expected_good = count / (1 + math.exp(-model.log_odds(votes)))
            total_good += expected_good
            for rule_idx, vote in enumerate(votes):
                correct_counts[rule_idx] += {
                    GOOD: expected_good,
                    ABSTAIN: 0.0,
                    BAD: count - expected_good,
                }[vote]
        accuracies = tuple(
            max(0.5, (correct + PRIOR_ACCURACY * PRIOR_VOTES) / (total + PRIOR_VOTES))
            for correct, total in zip(correct_counts, vote_counts)
        )
        previous = model
        model = LabelModel(
            (total_good + 1) / (sum(pattern_counts.values()) + 2), accuracies
        )
        if (
            math.dist(
                (previous.good_share, *previous.accuracies),
                (model.good_share, *accuracies),
            )
            < 1e-9
        ):
            break
    return model


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Score each input row, returning ``doc_id``, its text signals, the rules' ``votes``, ``p_good`` and ``kept``.

    The corpus is scanned once, and the model is fitted on the votes for all rows. ``base_failed`` flags
    texts with fewer than 50 words (including null and empty texts) or with more than half their words in
    repeated phrases; these are always rejected. Rows with null or duplicate ids are scored normally.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules")
    signals_df = materialize(
        docs.select("doc_id", inline(array(text_signals(null_to_empty()))))
    )
    votes_df = signals_df.withColumn("votes", array(*(rule.vote() for rule in rules)))
    pattern_counts = {
        tuple(votes): count
        for votes, count in sorted(votes_df.groupBy("votes").count().collect())
    }
    model = fit_label_model(pattern_counts, len(rules))
    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    p_good = 1 / (1 + exp(-model.log_odds(col("votes"))))
    return votes_df.withColumns(
        {
            "p_good": p_good,
            "base_failed": base_failed,
            "kept": ~base_failed & (p_good >= threshold),
        }
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
