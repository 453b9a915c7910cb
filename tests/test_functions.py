"""Test column expressions against pure Python references. Inputs are synthetic, and most are intentionally malformed."""

import hashlib
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.helpers import create_dataframe, staged_row
from tillhouse.functions import dates, keys, money, text
from tillhouse.functions.dates import timestamp_literal
from tillhouse.schemas import STAGED_LINES

PADDING = ["", " ", "\t", "\xa0", "\n", " ", "\x1f"]
NUMBERS = [
    "0",
    "-0",
    "+7",
    "007",
    "1.9",
    "-1.9",
    "-0.5",
    "1.",
    ".5",
    "1e3",
    "1,5",
    "--1",
    "٣",
    "",
    "12.0",
    "12.00",
]
NUMBERS += ["9" * 7, "9" * 8, "9" * 18, "9" * 19, "9999999." + "9" * 9, "1." + "9" * 10]


def evaluate(spark, function, texts):
    df = create_dataframe(
        spark, {"text": "string"}, [{"text": value} for value in texts]
    )
    return dict(df.select("text", function(col("text"))).collect())


def with_padding(texts):
    return [
        left + value + right for left, value, right in product(PADDING, texts, PADDING)
    ]


def parse_date(value):
    try:
        return datetime.strptime(value, "%m/%d/%Y %H:%M")
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("reader", "form", "convert"),
    [
        (text.read_number, r"[+-]?\d{1,7}(\.\d{1,9})?", Decimal),
        (
            text.read_whole_number,
            r"[+-]?\d{1,7}(\.\d{1,9})?",
            lambda value: int(Decimal(value)),
        ),
        (text.read_customer_id, r"\d{1,18}(\.0)?", lambda value: int(Decimal(value))),
    ],
)
def test_parses_only_numbers_in_expected_format(spark, reader, form, convert):
    for value, actual in evaluate(spark, reader, with_padding(NUMBERS)).items():
        stripped = value.strip(text.WHITE_SPACE)
        assert actual == (
            convert(stripped) if re.fullmatch(form, stripped, re.ASCII) else None
        ), repr(value)


def test_parses_only_valid_timestamps(spark):
    date_parts = (
        ["0", "2", "03", "12", "13"],
        ["0", "01", "13", "29", "31"],
        ["0000", "1900", "2011", "2012", "11"],
    )
    times = ["0:00", "2:30", "09:05", "23:59", "24:00", "9:60", "9:5", "9:00:00"]
    texts = [
        f"{'/'.join(day)} {time}" for day in product(*date_parts) for time in times
    ] + with_padding(["1/2/2011 3:04"])
    for value, actual in evaluate(spark, text.read_timestamp, texts).items():
        stripped = value.strip(text.WHITE_SPACE)
        assert actual == (
            parse_date(stripped)
            if re.fullmatch(r"\d+/\d+/\d{4} \d+:\d\d", stripped)
            else None
        ), repr(value)


def test_trimmed_and_is_blank_handle_unicode_whitespace(spark):
    texts = with_padding(["", "a", "~", "~a", "é", "a b", "\U0001f600"])
    assert evaluate(spark, text.trimmed, texts) == {
        value: value.strip(text.WHITE_SPACE) for value in texts
    }
    assert evaluate(spark, text.is_blank, texts) == {
        value: not value.strip(text.WHITE_SPACE) for value in texts
    }


def test_title_case_capitalises_each_run_of_letters(spark):
    texts = ["".join(chars) for chars in product("aBé -'2\t", repeat=4)]
    assert evaluate(spark, text.title_case, texts) == {
        value: value.strip().title() for value in texts
    }


@pytest.mark.parametrize(
    "function", [text.trimmed, text.is_blank, text.read_number, text.read_timestamp]
)
def test_null_input_returns_null(spark, function):
    assert evaluate(spark, function, [None]) == {None: None}


def test_division_rounds_once_and_half_away_from_zero(spark):
    cases = [
        ("0.01", 2),
        ("-0.01", 2),
        ("0.05", 3),
        ("4999999.99", 10**9),
        ("5000000.00", 10**9),
        ("9" * 24, 7),
    ]
    df = create_dataframe(
        spark,
        {"a": "decimal(38,2)", "n": "bigint"},
        [{"a": Decimal(a), "n": n} for a, n in cases],
    )
    for amount, count, actual in df.select(
        "a", "n", money.divide_to_cents(col("a"), col("n"))
    ).collect():
        assert actual == (amount / count).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_seconds_between_rounds_down_and_ignores_daylight_saving(spark):
    start = datetime(2011, 3, 13, 1, 30)
    deltas = [
        timedelta(hours=2),
        timedelta(microseconds=999_999),
        timedelta(microseconds=-1),
    ]
    result_df = spark.range(1).select(
        *(
            dates.seconds_between(
                timestamp_literal(start), timestamp_literal(start + delta)
            )
            for delta in deltas
        )
    )
    assert tuple(result_df.first()) == (7200, 0, -1)


def test_sale_id_hash_ignores_case_padding_and_fractional_seconds(spark):
    row = staged_row(" C7", "2011-03-13 02:30:05.900", -2, "1.50", stock_code="Ab01 ")
    actual = (
        create_dataframe(spark, STAGED_LINES, [row])
        .select(keys.sale_id_hash())
        .first()[0]
    )
    assert actual == hashlib.md5(b"c7|ab01|2011-03-13 02:30:05|-2|1.50").hexdigest()


def test_row_digest_distinguishes_nulls_and_field_boundaries(spark):
    rows = [
        {"a": a, "b": b}
        for a, b in product([None, "", "x", "xx", "\xff", "\xfe", "�"], repeat=2)
    ]
    digests_df = create_dataframe(spark, {"a": "string", "b": "string"}, rows).select(
        keys.row_digest(["a", "b"])
    )
    assert digests_df.distinct().count() == len(rows)
