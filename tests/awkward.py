"""Generators for small edge-case input tables. All values are synthetic, and many are deliberately malformed.

Values are sampled from short lists, so ties, duplicates, boundary values and hot keys are common.
"""

import hashlib
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.helpers import write_table
from tillhouse.schemas import EXPORT_HEADERS, INPUT_TABLES

# Maps each export field to (typical values, edge-case values).
EXPORT_TEXTS = {
    "invoice_no": (
        ["1001", "1002", "C1003"],
        [None, "", " ", "c1003", "\xa01001\t", "　c9\n", "é1"],
    ),
    "stock_code": (["AB01", "AB02", "CD01"], [None, "", "ab01 ", "M", " CD01", "ZZ99"]),
    "description": (
        ["TEA TRAY", "CAFÉ SIGN"],
        [None, "", " tea tray ", 'A 12" RULE, BOXED', "TWO\nLINES", "\x1cX\x1f"],
    ),
    "quantity": (
        ["1", "2", "-2", "12"],
        [None, "0", "0.9", "-0.9", "-1.9", "+3", "99", "100", "-99", "-100"]
        + ["1e3", "12345678", "1.", ".5", " 4\n", "٣"],
    ),
    "invoice_date": (
        [
            "3/13/2011 2:30",
            "7/1/2011 8:00",
            "7/1/2011 7:59",
            "12/31/2011 23:59",
            "07/04/2011 00:00",
        ],
        [
            None,
            "",
            "2/29/2011 9:00",
            "2/29/2012 9:00",
            "1/1/2011 24:00",
            "1/1/2011 9:60",
            "1/1/2011 9:5",
        ]
        + [
            "13/1/2011 9:00",
            "0/1/2011 9:00",
            "1/1/0000 9:00",
            "1/1/11 9:00",
            "2011-07-01 09:00",
        ]
        + ["\xa07/2/2011 9:00\n", "7/2/2011  9:00"],
    ),
    "unit_price": (
        ["1.50", "2", "0"],
        [
            None,
            "0.004",
            "0.005",
            "2.675",
            "-0.001",
            "-0",
            "10000",
            "10000.000000001",
            "9999999.999999999",
            "£2",
            "1,5",
        ],
    ),
    "customer_id": (
        ["7", "8", None],
        ["7.0", "7.00", "007", "0", "-7", " 8 ", "9" * 18, "9" * 19, "", "walk-in"],
    ),
    "country": (
        ["Norland", "Côte D'Or"],
        [None, "", "NORLAND", "côte d'or", "st. éloi-sur-mer (2nd)", " a  b ", "x\ty"],
    ),
}
CODES = [
    "AB01",
    "AB02",
    "AB03",
    "CD01",
    "CD02",
    "M",
    "01X",
    "É1",
    "\U0001f600Z9",
    "ＡB",
]
DESCRIPTIONS = [
    "TEA TRAY",
    " tea tray",
    "CAFÉ SIGN",
    "café sign",
    "",
    "unknown product",
    "\U0001f600",
    "Ａ",
]
COUNTRIES = ["Norland", "norland", "Ålstad", "Unknown", "N" * 101]
PRICES = [Decimal(text) for text in ("1.00", "1.00", "1.00", "1.01", "2.50", "0.00")]
QUANTITIES = [1, 1, 2, 2, -1, -2, 3, 500]
EXTREME_QUANTITIES = [-(2**31), 0, 2**31 - 1]
EXTREME_PRICES = [Decimal("99.99"), Decimal("-0.01")]
BATCHES = {
    "b1": "SUCCESS",
    "b2": "SUCCESS",
    "b3": "FAILED",
    "b4": "SUCCESS_NO_DATA",
    "b5": "success",
    "b6": "SUCCESS",
}
# Cutoff dates, month boundaries, the Unix epoch, and a time in the DST gap of the test session's time zone.
BOUNDARY_TIMESTAMPS = [
    "2009-12-01",
    "2010-01-01",
    "2010-03-14 02:30",
    "2010-03-31",
    "2010-04-01",
    "2010-09-02",
    "2010-12-01",
]
BOUNDARY_TIMESTAMPS += ["2011-01-01", "2011-02-01", "2011-03-01", "1970-01-01"]
OFFSETS = [timedelta(microseconds=micros) for micros in (0, 0, 0, -1, 1, 59_999_999)]
OFFSETS += [
    timedelta(hours=72),
    timedelta(hours=72, microseconds=1),
    timedelta(days=7),
    timedelta(days=14),
]


def write_empty_tables(data_dir):
    for name in INPUT_TABLES:
        write_table(data_dir, name, [])
    return str(data_dir)


def write_edge_case_tables(data_dir, seed=0):
    rng = random.Random(seed)
    staged_lines = _with_duplicates(rng, [_staged_line(rng) for _ in range(500)])
    staged_lines += [
        _staged_line(rng) | _to_sale_row(line) for line in rng.sample(staged_lines, 150)
    ]
    tables = {
        "invoice_export": _with_duplicates(
            rng, [_export_row(rng) for _ in range(900)] + [{}, {"country": " "}]
        ),
        "csv_records": _csv_records(rng),
        "staged_lines": staged_lines,
        "fact_lines": _fact_lines(rng, staged_lines),
        "dim_product": [
            _product(rng, key, code)
            for key, code in enumerate([*CODES[1:], " ab02", "AB03"], start=1)
        ],
        "dim_customer": _customers(rng),
        "customer_edits": _with_duplicates(
            rng, [_customer_edit(rng, i) for i in range(120)]
        ),
        "batch_log": [
            _log_entry(rng, batch_id, status) for batch_id, status in BATCHES.items()
        ],
        "dq_metrics": [_metric(rng, i) for i in range(80)],
        "dq_quarantine": [_quarantine_row(rng, i) for i in range(200)],
        "quality_rules": [_rule(rng, i) for i in range(40)],
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rng.sample(rows, len(rows)))
    return str(data_dir)


def _with_duplicates(rng, rows):
    """Duplicate random rows, then add skew by repeating the first row until it is a third of the table."""
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rows + [rows[0]] * (len(rows) // 2)


def _random_timestamp(rng):
    return datetime.fromisoformat(rng.choice(BOUNDARY_TIMESTAMPS)) + rng.choice(OFFSETS)


def _export_row(rng):
    return {
        name: rng.choice(edge if rng.random() < 0.3 else typical)
        for name, (typical, edge) in EXPORT_TEXTS.items()
    }


def _csv_records(rng):
    names = list(EXPORT_HEADERS.values())
    fields = dict(zip(names, EXPORT_HEADERS, strict=True))
    extra_cols = {
        "Paid": ["true", " FALSE "],
        "Box No": ["1", "+2"],
        "Ship-Date": ["x"],
        "Validated": ["1", "NA"],
        "": [""],
    }
    headers = [
        names,
        names[::-1],
        [*names, *extra_cols, "Country"],
        names[:5],
        [name.lower() for name in names],
    ]

    def format_cell(text):
        if text is None:
            return rng.choice(["", "NA", "#N/A", '"null"', '""'])
        needs_quotes = any(char in text for char in ',"\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def format_record(header, row):
        cells = [
            (
                format_cell(row[fields[name]])
                if name in fields
                else rng.choice(extra_cols.get(name, "12"))
            )
            for name in header
        ]
        malformed = [
            [],
            cells[:3],
            [*cells, ""],
            ['12" RULE', *cells[1:]],
            ['"a"b'],
            ['"cut off'],
            [""] * len(cells),
        ]
        return ",".join(
            rng.choice(malformed) if rng.random() < 0.15 and len(header) < 9 else cells
        )

    shared_rows = [_export_row(rng) for _ in range(60)]
    files = [
        [
            ",".join(map(format_cell, header)),
            *(format_record(header, row) for row in rng.choices(shared_rows, k=50)),
        ]
        for header in headers
    ]
    files += [[",".join(names)], ['"InvoiceNo,StockCode', "1,2", ""], ["", "1", "1,2"]]
    return [
        {
            "file_name": f"drop_{file_index}.csv",
            "record_no": 3 * record_index + file_index,
            "content": text.encode("latin-1", "replace"),
        }
        for file_index, records in enumerate(files)
        for record_index, text in enumerate(records)
    ]


def _line_measures(rng):
    """Generate a line's amounts, flags and load metadata, which may be inconsistent with each other."""
    quantity = rng.choice(EXTREME_QUANTITIES if rng.random() < 0.01 else QUANTITIES)
    price = rng.choice(EXTREME_PRICES if rng.random() < 0.03 else PRICES)
    return {
        "quantity": quantity,
        "unit_price": price,
        "line_total": quantity * price + rng.choice([0, 0, Decimal("0.01")]),
        "is_cancellation": (quantity < 0) != (rng.random() < 0.1),
        "is_valid_sale": (quantity > 0) != (rng.random() < 0.1),
        "is_return": (quantity < 0) != (rng.random() < 0.1),
        "is_guest_purchase": rng.random() < 0.1,
        "batch_id": rng.choice([*list(BATCHES)[:-1], "unlogged"]),
        "loaded_at": _random_timestamp(rng),
    }


def _staged_line(rng):
    stock_code = rng.choice([*CODES, "ab01 ", "NEVER", "L" * 51])
    line = _line_measures(rng) | {
        "invoice_no": rng.choice(["1001", "1002", "C1003", "c1003 ", "1004"]),
        "stock_code": stock_code,
        "description": (
            rng.choice(DESCRIPTIONS) if rng.random() < 0.05 else f"ITEM {stock_code}"
        ),
        "invoice_date": _random_timestamp(rng),
        "customer_id": rng.choice([None, None, 0, 7, 7, 7, 8, rng.randrange(9, 90)]),
        "country": rng.choice(COUNTRIES),
        "is_adjustment": False,
    }
    return line | ({"is_valid_sale": False} if stock_code == "NEVER" else {})


def _to_sale_row(line):
    sale_columns = [
        "invoice_no",
        "stock_code",
        "description",
        "invoice_date",
        "quantity",
        "unit_price",
    ]
    return {
        name: line[name]
        for name in sale_columns + ["is_valid_sale"] * (line["stock_code"] == "NEVER")
    }


def _fact_lines(rng, staged_lines):
    def hash_natural_key(line):
        codes = [line[name].strip(" ").lower() for name in ("invoice_no", "stock_code")]
        key_parts = [
            *codes,
            f"{line['invoice_date']:%Y-%m-%d %H:%M:%S}",
            line["quantity"],
            line["unit_price"],
        ]
        return hashlib.md5("|".join(map(str, key_parts)).encode()).hexdigest()

    rows = []
    for i in range(900):
        timestamp = _random_timestamp(rng)
        keys = {
            "sales_key": 7 * i - 20,
            "sales_pk_id": (
                hash_natural_key(rng.choice(staged_lines))
                if rng.random() < 0.1
                else f"id{i}"
            ),
            "product_key": rng.choice(
                [1, 1, 1, rng.randrange(1, 14), rng.randrange(1, 14)]
            ),
            "customer_key": rng.choice(
                [1, 3, 3, rng.randrange(1, 32), rng.randrange(1, 32)]
            ),
            "date_key": (
                rng.choice([20100230, 0, -1, 20120101])
                if rng.random() < 0.02
                else int(f"{timestamp:%Y%m%d}")
            ),
            "invoice_no": rng.choice(
                ["hot", str(rng.randrange(120)), str(rng.randrange(120))]
            ),
            "invoice_timestamp": timestamp,
        }
        rows.append(keys | _line_measures(rng))
    return rows


def _product(rng, product_key, stock_code):
    return {
        "product_key": product_key,
        "stock_code": stock_code,
        "description": rng.choice(DESCRIPTIONS),
        "avg_unit_price": rng.choice([None, *PRICES]),
        "first_seen_date": rng.choice([None, date(2009, 1, 1)]),
        "is_active": rng.random() < 0.8,
    }


def _customers(rng):
    customer_ids = [None, 0, 7, None, None, 7, *range(8, 30)]
    return [
        {
            "customer_key": key,
            "customer_id": customer_id,
            "country": "MULTIPLE" if key == 1 else rng.choice([None, *COUNTRIES]),
            "is_guest": key in (1, 5),
            "first_purchase_date": rng.choice([None, date(2009, 1, 1)]),
            "total_revenue": rng.choice([None, *PRICES]),
            "is_active": rng.random() < 0.7,
        }
        for key, customer_id in enumerate(customer_ids, start=1)
    ]


def _customer_edit(rng, edit_id):
    return {
        "edit_id": edit_id,
        "customer_id": rng.choice([None, 0, 7, 7, 7, 8, 500, 501]),
        "country": rng.choice([None, None, "Norland", "norland"]),
        "is_active": rng.choice([None, True, True]),
        "edited_at": _random_timestamp(rng),
    }


def _log_entry(rng, batch_id, status):
    counts = {
        name: rng.choice([None, 0, 5])
        for name in ("rows_extracted", "rows_loaded_staging", "rows_quarantined")
    }
    return {
        "batch_id": batch_id,
        "status": status,
        "batch_start": datetime(2011, 1, rng.randrange(1, 3)),
    } | counts


def _metric(rng, metric_id):
    execution_date = datetime(2011, 6, 24) + timedelta(
        days=rng.choice([-57, -29, -28, -1, 0, 1, 40])
    )
    return {
        "metric_id": metric_id,
        "batch_id": "b1",
        "rule_name": rng.choice(["one", "One"]),
        "rule_category": rng.choice([None, "data_integrity"]),
        "rows_processed": rng.choice([0, 30, 30, 10**15]),
        "rows_passed": 0,
        "rows_quarantined": rng.choice([0, 1, 3, 10**14]),
        "rows_dropped": rng.choice([0, 0, 9]),
        "execution_timestamp": execution_date + rng.choice(OFFSETS),
    }


def _quarantine_row(rng, quarantine_id):
    reason = rng.choice(
        ["suspicious_unit_price", "negative_unit_price", "zero_quantity"]
    )
    return {f"original_{name}": text for name, text in _export_row(rng).items()} | {
        "quarantine_id": quarantine_id,
        "batch_id": rng.choice(["b1", "b3", "lost"]),
        "rule_name": f"quarantine_{reason}",
        "dq_reason": reason,
        "quarantined_at": _random_timestamp(rng),
    }


def _rule(rng, rule_index):
    return {
        "rule_id": f"R{rule_index}",
        "column_name": rng.choice(
            [*EXPORT_HEADERS, "quantity", "unit_price", "Quantity", "no such `column`"]
        ),
        "check_kind": rng.choice(
            ["required", "minimum", "maximum", "max_length", "Required"]
        ),
        "threshold": rng.choice(
            [
                None,
                Decimal("0.00"),
                Decimal("-1.90"),
                Decimal("4.50"),
                Decimal("10000.00"),
            ]
        ),
        "rule_action": "flag",
    }
