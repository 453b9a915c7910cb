"""Document-level text quality signals, computed per row with built-in functions to avoid a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillhouse.llm.corpus import WORD, bind_once

SYMBOL = "[#*$%&|<>]"
# Letters or digits, optionally joined by hyphens or apostrophes and surrounded by ordinary punctuation.
PLAIN_WORD = (
    r"""(?<!\S)["'(¿¡«„“]?[\p{L}\p{N}][\p{L}\p{M}\p{N}'’-]*+[.,;:!?")»”]{0,3}(?!\S)"""
)
SENTENCE_ENDS = list(".!?\"'»”…。！？")
# The most common function words (stop words) in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for with as was on be by
    der die und den von zu das mit sich auf für ist im nicht ein eine
    de la le et les des en un du une que est pour qui dans
    el y los se del las por con no una su para es
""".split()
REPEAT_WINDOW = 3


def text_signals(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    Fields: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines containing a word),
    ``n_dup_lines`` (those that duplicate an earlier line), ``n_ended_lines`` (those with terminal punctuation),
    ``n_repeat_words`` (words covered by a duplicate trigram), ``n_plain_words`` and ``n_function_words``.
    """

    def build_signals(words: Column, lines: Column) -> Column:
        signals = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": bind_once(_sliding_windows(words), _count_repeated_words),
            "n_lines": size(lines),
            "n_ended_lines": size(F.filter(lines, _ends_sentence)),
            "n_plain_words": regexp_count(text, lit(PLAIN_WORD)),
            "n_function_words": size(
                F.filter(words, lambda word: word.isin(FUNCTION_WORDS))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    lines_with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return bind_once(
        all_words,
        lambda words: bind_once(
            lines_with_words, lambda lines: build_signals(words, lines)
        ),
    )


def _ends_sentence(line: Column) -> Column:
    return substring(rtrim(line, lit(" \t\r")), -1, 1).isin(SENTENCE_ENDS)


def _sliding_windows(words: Column) -> Column:
    def build_ngram(last_word: Column, start: Column) -> Column:
        return concat_ws(
            " ",
            *(words[start + offset] for offset in range(REPEAT_WINDOW - 1)),
            last_word
        )

    return transform(F.slice(words, REPEAT_WINDOW, size(words)), build_ngram)


def _count_repeated_words(ngrams: Column) -> Column:
    """Count words covered by duplicate n-grams. Sorting makes duplicates adjacent: O(n log n) instead of O(n^2)."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            return (entry["words"] == get(sorted_ngrams, idx - 1)["words"]) | (
                entry["words"] == get(sorted_ngrams, idx + 1)["words"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = transform(
            starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
        )
        return size(array_distinct(flatten(positions)))

    entries = transform(
        ngrams, lambda ngram, start: struct(ngram.alias("words"), start.alias("start"))
    )
    all_distinct = size(array_distinct(ngrams)) == size(ngrams)
    return when(all_distinct, 0).otherwise(
        bind_once(sort_array(entries), count_covered_words)
    )
