"""Generate labelled PII spans for an unannotated corpus.

Passages from the corpus are labelled with their regex matches. Synthetic PII in formats the patterns
miss is inserted into the same passages, along with hard negatives, which are left unlabelled.
"""

import random
import re
import string
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substr, xxhash64

from tillhouse.llm.corpus import bounded_sample, null_to_empty
from tillhouse.llm.pii_patterns import find_pattern_matches
from tillhouse.llm.tagger import Span
from tillhouse.llm.tasks import python_column

PASSAGE_CHARACTERS = 600
# Template placeholders: # is a digit, N a number up to 255, X a hex digit and W a word from the passage.
PII_TEMPLATES = {
    "email": [
        "W@W.com",
        "W.W@W.org",
        "W.##@W#.W.net",
        "W_W@W.de",
        "W [at] W [dot] com",
        "W.W(at)W.org",
        "W[at]W.net",
    ],
    "ip": [
        "N.N.N.N",
        "N.N.N.N",
        "2001:XXX:XXXX:XXXX:XX:XXXX:XXX:XXXX",
        "2XXX:XXXX::XXXX:XX",
    ],
    "card": [
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
        "34#############",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## ########",
    ],
    None: [
        "19##-0#-1#",
        "#/##/20##",
        "##:##:##",
        "v#.#.##",
        "$#,###.##",
        "#####",
        "#.#",
        "##%",
        "(19##)",
        "@W",
        "W.com",
        "https://W.org/W/###",
        "W-W",
        "W's",
        "[#]",
        "X" * 32,
        "N, N, N",
        "W_W()",
    ],
}
# (prefix, suffix) pairs for synthetic values, weighted towards a single trailing space.
SPAN_DELIMITERS = [
    *[("", " ")] * 4,
    ("", ", "),
    ("", ". "),
    ("", ".\n"),
    ("", "\n"),
    ("(", ") "),
    ("<", "> "),
    ('"', '" '),
]
# Shorter digit runs match the card pattern but are not labelled as cards for training.
MIN_CARD_CHARACTERS = 14


def bootstrap_labels(
    docs: DataFrame, max_passages: int = 2_500, seed: int = 0
) -> DataFrame:
    """Build training rows of ``text`` and ``spans`` from a deterministic sample of up to ``max_passages`` passages."""
    sample_key = xxhash64(null_to_empty(), "doc_id", lit(seed))
    start = (
        pmod(
            sample_key,
            greatest(length(null_to_empty()) - PASSAGE_CHARACTERS, lit(0)) + 1,
        ).cast("int")
        + 1
    )
    passages_df = docs.select(
        sample_key.alias("draw"),
        substr(null_to_empty(), start, lit(PASSAGE_CHARACTERS)).alias("text"),
    )
    sample = [
        row.text
        for row in bounded_sample(passages_df, col("draw"), max_passages).collect()
    ] or [""]
    # For a small corpus, cycle through the sample with different synthetic values on each pass.
    label_batch = partial(
        map,
        lambda idx: _label_passage(
            sample[idx % len(sample)], random.Random(f"{seed}/{idx}")
        ),
    )
    return_type = (
        "struct<text string, spans array<struct<kind string, start int, end int>>>"
    )
    example = python_column(
        docs.sparkSession, label_batch, return_type, col("id")
    ).alias("example")
    return docs.sparkSession.range(max_passages).select(example).select("example.*")


def _label_passage(passage: str, rng: random.Random) -> tuple[str, list[Span]]:
    words = re.findall(r"[^\W\d_]{2,12}", passage) or [
        "".join(rng.choices(string.ascii_lowercase, k=6))
    ]
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(256)),
        "X": lambda: rng.choice("0123456789abcdef"),
        "W": lambda: rng.choice(words),
    }
    # Split only before a word, since no pattern can match across that boundary.
    boundaries = [
        0,
        *(match.end() for match in re.finditer(r"\s(?=[^\W\d])", passage)),
        len(passage),
    ]
    split_points = sorted(rng.choices(boundaries, k=5))
    text, spans = "", []
    for start, end in zip([0, *split_points], [*split_points, len(passage)]):
        for kind, match_start, match_end in find_pattern_matches(passage[start:end]):
            if kind != "card" or match_end - match_start >= MIN_CARD_CHARACTERS:
                spans.append((kind, len(text) + match_start, len(text) + match_end))
        text += passage[start:end] + " " * (end == len(passage))
        kind, (prefix, suffix) = rng.choice([*PII_TEMPLATES, None, None]), rng.choice(
            SPAN_DELIMITERS
        )
        synthetic_value = "".join(
            generators[char]() if char in generators else char
            for char in rng.choice(PII_TEMPLATES[kind])
        )
        if kind:
            spans.append(
                (kind, len(text + prefix), len(text + prefix + synthetic_value))
            )
        text += prefix + synthetic_value + suffix
    return text, spans
