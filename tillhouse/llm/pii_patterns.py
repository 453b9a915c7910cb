"""Regex patterns for standard PII formats, and validation checks for each kind of span.

Each search returns the leftmost non-overlapping matches and runs in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator

from tillhouse.llm.tagger import Span

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9]++)+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# A span predicted by the tagger must fully match the pattern for its kind, unless it is in a standard format.
_LOOSE_PATTERNS = {
    "email": re.compile(
        r"[\w.%+'-]+(@| ?[\[(]at[\])] ?)[\w-]+((\.| ?[\[(]dot[\])] ?)[\w-]+)+",
        re.IGNORECASE,
    ),
    "ip": re.compile(
        r"([0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|([0-9a-f]{1,4}:){2,6}(:[0-9a-f]{1,4}){1,4}",
        re.IGNORECASE,
    ),
    "card": re.compile(r"[2-6]([ .-]?[0-9]){13,18}"),
    "phone": re.compile(
        r"(\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}([ /-][0-9]{2,8}){1,4}"
    ),
}


def find_pattern_matches(text: str) -> Iterator[Span]:
    """Yield unvalidated matches of the standard PII formats, ordered by kind and then start offset."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()
    for kind, pattern in _NUMBER_PATTERNS.items():
        yield from ((kind, *match.span()) for match in pattern.finditer(text))


def find_base_spans(text: str) -> list[Span]:
    """Return the pattern matches that pass validation.

    These are email addresses, IPv4 addresses with octets up to 255, card numbers with 16 to 19 digits
    that pass the Luhn check, and phone numbers with a leading + and 8 to 15 digits.
    """
    return [
        (kind, start, end)
        for kind, start, end in find_pattern_matches(text)
        if _is_valid_match(kind, text[start:end])
    ]


def is_plausible(kind: str, candidate: str) -> bool:
    """Validate a predicted value for its kind. The tagger learns shape and context, but not digit counts or checksums."""
    if kind not in _LOOSE_PATTERNS:
        return True
    # A greedy search can miss a standard-format value by also consuming an adjacent number.
    if (
        kind in ("ip", "phone")
        and _NUMBER_PATTERNS[kind].fullmatch(candidate)
        and _is_valid_match(kind, candidate)
    ):
        return True
    digit_checks = {
        "card": luhn_remainder(candidate) == 0,
        "phone": 10 <= len(_digits(candidate)) <= 15,
    }
    return digit_checks.get(kind, True) and bool(
        _LOOSE_PATTERNS[kind].fullmatch(candidate)
    )


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum modulo 10, which is zero if the check digit is valid."""
    digits = _digits(number)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def _is_valid_match(kind: str, candidate: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in candidate.split(".")
        )
    if kind == "card":
        return 16 <= len(_digits(candidate)) <= 19 and luhn_remainder(candidate) == 0
    return kind == "email" or 8 <= len(_digits(candidate)) <= 15


def _digits(text: str) -> list[int]:
    return [int(char) for char in text if char in string.digits]
