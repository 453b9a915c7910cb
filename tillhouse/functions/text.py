"""Column expressions for parsing and normalizing string fields in the shop's exports.

Parsers return null for malformed input, so one bad value never fails a load.
Whitespace means any character with the Unicode White_Space property, including the no-break space.
Nearly all values are already clean, so the functions check for that first and skip the expensive path.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    initcap,
    lit,
    regexp_replace,
    substring,
    substring_index,
    translate,
    upper,
    when,
)

from tillhouse.functions.columns import to_column

# The characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# Regex patterns for the export's typed fields.
NUMBER_PATTERN = r"[+-]?[0-9]{1,7}(?:\.[0-9]{1,9})?"
CUSTOMER_ID_PATTERN = r"[0-9]{1,18}(?:\.0)?"
DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}:[0-9]{2})"

# Date formats a load can be configured to accept: name -> (regex, replacement that puts the fields in ISO order).
DATE_FORMATS = {
    "shop": (DATE_PATTERN, "$3-$1-$2 $4"),
    "iso": (
        r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?)",
        "$1",
    ),
    "day_only": (r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})", "$3-$1-$2"),
}
SHOP_DATE_FORMATS = ("shop",)


def padded_pattern(pattern: str) -> str:
    """Build a regex that matches an entire string against ``pattern``, allowing surrounding whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    text = to_column(text)
    is_trimmed = _starts_with_visible_ascii(text) & _starts_with_visible_ascii(
        substring(text, -1, 1)
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or all whitespace. Returns null for null input."""
    return ~_starts_with_visible_ascii(to_column(text)) & (
        btrim(text, lit(WHITE_SPACE)) == ""
    )


def code(text: Column | str) -> Column:
    """Normalize an invoice number or stock code by trimming and uppercasing it."""
    return upper(trimmed(text))


def title_case(text: Column) -> Column:
    """Trim the text and convert each run of letters to title case.

    ``initcap`` only starts a word after a space, so a temporary space is inserted before every run.
    """
    spaced = regexp_replace(trimmed(text), r"(?<=\P{L})(?=\p{L})", " ")
    title_cased = regexp_replace(initcap(spaced), r" (?=\p{L})", "")
    return when(text.rlike(r"\A[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z"), text).otherwise(
        title_cased
    )


def character_pattern(text: Column | str) -> Column:
    """Replace every ASCII digit with 9 and every ASCII letter with A."""
    return translate(text, string.digits + string.ascii_letters, "9" * 10 + "A" * 52)


def read_number(text: Column | str) -> Column:
    """Parse a quantity or price as an exact decimal: optional sign, up to 7 integer digits and 9 decimal places."""
    return _trim_if_matches(text, NUMBER_PATTERN).cast("decimal(16,9)")


def read_whole_number(text: Column | str) -> Column:
    """Parse a number like ``read_number``, truncating it toward zero."""
    return substring_index(_trim_if_matches(text, NUMBER_PATTERN), ".", 1).cast("int")


def read_customer_id(text: Column | str) -> Column:
    """Parse a customer id, allowing the trailing ``.0`` that spreadsheets often add."""
    return substring_index(_trim_if_matches(text, CUSTOMER_ID_PATTERN), ".", 1).cast(
        "bigint"
    )


def read_timestamp(
    text: Column | str, formats: Sequence[str] = SHOP_DATE_FORMATS
) -> Column:
    """Parse text as ``timestamp_ntz`` using the named ``DATE_FORMATS``. Returns null for an invalid date or time.

    The shop's own format is ``M/D/YYYY H:MM``. Fields are put in ISO order and cast, so the session time zone
    has no effect. Any other text matches the regex fallback, which leaves the fields empty and casts to null.
    """
    iso_strings = (
        regexp_replace(text, rf"{padded_pattern(pattern)}|\A(?s:.*)", repl)
        for pattern, repl in map(DATE_FORMATS.get, formats)
    )
    return coalesce(*(iso.try_cast("timestamp_ntz") for iso in iso_strings))


def detect_date_format(text: Column | str, formats: Sequence[str]) -> Column:
    """Return the name of the first matching date format, assuming one of ``formats`` matches."""
    *candidates, fallback = formats
    return coalesce(
        *(when(read_timestamp(text, [fmt]).isNotNull(), fmt) for fmt in candidates),
        lit(fallback),
    )


def _trim_if_matches(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it matches ``pattern``, otherwise null."""
    text = to_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text).when(
        text.rlike(padded_pattern(pattern)), btrim(text, lit(WHITE_SPACE))
    )


def _starts_with_visible_ascii(text: Column) -> Column:
    """Return true only if the text starts with a visible ASCII character, using a cheap first-byte comparison."""
    return text.between("!", "~")
