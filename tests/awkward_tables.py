"""Small edge-case tables with nulls, duplicates, skewed keys and malformed files.

All data is synthetic, including the corrupted JSON.
"""

import json
import random

from assaylake.schemas import ACTIVITY_FIELDS
from tests.helpers import (
    INF,
    NAN,
    make_activity,
    make_api_call,
    make_delivery,
    page,
    make_raw_file,
    make_raw_record,
    make_silver_file,
)

NUMERIC_STRINGS = [
    "5",
    "50.5",
    " 7 ",
    "+.5",
    "1e2",
    "100.0001",
    "-3",
    "0",
    "NaN",
    "inf",
    "-Infinity",
    None,
]
NON_NUMERIC_STRINGS = ["", " ", ">10", "5,5", "30 nM", "5d", "0x10", "1_000"]
TYPES = ["IC50"] * 8 + ["KI", "KI", "KD", "EC50", "T1/2", "%F", "IC50 ", ""]
UNITS = ["nM"] * 10 + [
    "uM",
    "\N{MICRO SIGN}M",
    "\N{GREEK SMALL LETTER MU}M",
    "pM",
    "M",
    "nm",
    "%",
]
MALFORMED_PAGES = [
    "",
    page(1, 2)[:90],
    "<html>",
    "{}",
    '{"activities": {}}',
    page(1) + " junk",
    "[]",
]

MINUTES_IN_A_QUARTER = 90 * 24 * 60


def make_edge_case_tables():
    rng = random.Random(7)
    return {
        "silver_activities": _make_silver_activities(rng),
        "raw_activities": make_deliveries(rng),
        "api_responses": _calls(rng),
        "raw_pages": make_raw_files(rng),
        "silver_pages": _make_silver_files(rng),
        "ingest_state": [
            (1, 3, 10, False),
            (2, 2, 10, False),
            (3, 1, 0, True),
            (4, 9, 40, False),
            (5, 1, 0, False),
            (6, 2, 7, False),
            (40, 2, 5, False),
            (41, 1, 0, True),
            (99, 4, 15, False),
        ],
        "assays": [
            (f"A{n}", rng.choice([None, "binding", "é" * 5000]))
            for n in range(0, 70, 2)
        ],
        "targets": [
            (
                f"T{n}",
                rng.choice([None, f"target {n}"]),
                rng.choice([None, "kinase", ""]),
            )
            for n in range(9)
        ],
    }


def _make_skewed_id(rng, prefix, n_values):
    """Return a random ID, skewed so that about a third of draws return ID 0."""
    return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(n_values)}"


def _fields(rng):
    return {
        "molecule_id": _make_skewed_id(rng, "M", 60) if rng.random() < 0.99 else "",
        "target_id": _make_skewed_id(rng, "T", 12),
        "assay_id": _make_skewed_id(rng, "A", 60),
        "standard_type": rng.choice(TYPES),
        "standard_units": rng.choice(UNITS),
        "document_id": _make_skewed_id(rng, "D", 8),
    }


def _inject_nulls(rng, row, null_rate=0.03):
    return row | {name: None for name in ACTIVITY_FIELDS if rng.random() < null_rate}


def _make_silver_activities(rng):
    edge_values = [
        0.0025,
        2.5,
        2.5,
        2500.0,
        2500.002,
        2500.003,
        0.0,
        -0.0,
        -4.0,
        NAN,
        INF,
        -INF,
    ]
    rows = []
    for _ in range(900):
        is_edge_case = rng.random() < 0.1
        value = rng.choice(
            edge_values if is_edge_case else [2.5, 2500.0, rng.randrange(1, 4000) / 4]
        )
        potency = (
            rng.choice([0.0, 14.0, 14.5, -1.0, NAN])
            if is_edge_case
            else rng.gauss(6.5, 1)
        )
        row = make_activity(
            rng.randrange(1500), standard_value=value, potency_value=potency
        )
        rows.append(_inject_nulls(rng, row | _fields(rng)))
    for assay_no, size in enumerate([10, 10, 10, 12, 14, 15, 9]):
        molecule_ids = [f"\N{TEST TUBE}{n}" if n % 2 else f"Ａ{n}" for n in range(size)]
        rows += [
            make_activity(2**40, assay_id=f"panel {assay_no}", molecule_id=molecule_id)
            for molecule_id in molecule_ids
        ]
    return rows + rows[:40] + [make_activity(7)] * 60


def make_deliveries(rng):
    rows = []
    for delivery_id in rng.sample(range(10_000), 400):
        activity_id = 7 if rng.random() < 1 / 3 else rng.randrange(1400, 1560)
        fields = _fields(random.Random(activity_id * 3 + rng.randrange(2)))
        if rng.random() < 0.5:
            fields["standard_type"] = fields["standard_type"].lower()
        if rng.random() < 0.3:
            column = rng.choice(["standard_value", "potency_value"])
            fields[column] = rng.choice(NUMERIC_STRINGS + NON_NUMERIC_STRINGS)
        minute = rng.randrange(0, MINUTES_IN_A_QUARTER, 1999)
        delay = rng.choice([0, 1, 60, 61, 20_000])
        fields["standard_relation"] = ["=", "=", ">", None][delivery_id % 4]
        row = make_delivery(delivery_id, activity_id, minute, delay, **fields)
        rows.append(_inject_nulls(rng, row))
    return rows + rows[:60] + [make_delivery(10_000, 1559)] * 40


def _make_records(rng, n_records, dirt):
    records = []
    for _ in range(n_records):
        row = make_raw_record(
            rng.randrange(2**40),
            standard_value=rng.choice([*NUMERIC_STRINGS, 2.25, 40]),
        )
        row |= _fields(rng)
        row["conditions"] = rng.choice([[{"standard_value": "x"}], {}, True])
        if rng.random() < dirt:
            invalid_overrides = (
                {"activity_id": 5},
                {"target_id": None},
                {"potency_value": ">1"},
            )
            row |= rng.choice(
                [*invalid_overrides, {"activity_id": None}, {"standard_value": ""}]
            )
        if rng.random() < 0.3:
            row["standard_type"] = row["standard_type"].lower()
            row["document_id"] = 'say "a\\b":\n 1.50 é'
            del row["assay_id"]
        records.append(row)
    return records


def _calls(rng):
    rows = [make_api_call(1, offset, body=page(1)) for offset in (-5, 3)]
    rows.append(make_api_call(6, 7, body=page(1, 2)))
    for feed_id in range(1, 25):
        for offset in range(0, 200 if feed_id == 1 else rng.randrange(5, 30), 5):
            size = 5 if feed_id == 1 else rng.choice([5, 5, 5, 6, 2, 0])
            success = {
                "body": page(
                    *_make_records(rng, size, dirt=0 if feed_id == 1 else 0.03)
                )
            }
            transient_errors = [
                {"error": "timeout"},
                {"error": "connection"},
                {"status": 599},
                None,
            ]
            fatal_errors = [
                success | {"status": 429},
                {"body": rng.choice([*MALFORMED_PAGES, None])},
            ]
            response_pool = (
                [success] * 8
                + [success | {"status": None}]
                + transient_errors * 2
                + fatal_errors
            )
            responses = (
                rng.choices(response_pool, k=4)
                if feed_id > 1
                else [{"status": 500}, success]
            )
            for attempt, response in enumerate(responses, start=1):
                timing = {
                    "elapsed_ms": rng.randrange(90),
                    "minute": rng.randrange(4000),
                }
                rows += (
                    [make_api_call(feed_id, offset, attempt, **response, **timing)]
                    if response
                    else []
                )
    return rows


def make_raw_files(rng):
    nonstandard_names = [
        "page_3_old.json",
        "page_03.json",
        "page_0.json",
        "page_.json",
        "Page_1.JSON",
    ]
    rows = [
        make_raw_file(30, name, page(5, 6))
        for name in [*nonstandard_names, "page_1.json.tmp", 1]
    ]
    rows += [make_raw_file(31, "notes.txt", "no page"), make_raw_file(32, 3, "")]
    rows += [
        make_raw_file(33, n, body) for n, body in enumerate(MALFORMED_PAGES, start=1)
    ]
    rows += [
        make_raw_file(
            34, 1, json.dumps({"activities": [3, None, "x", [], make_raw_record(2)]})
        )
    ]
    rows += [
        make_raw_file(40, n, page(*_make_records(rng, 5, dirt=0.2)))
        for n in range(1, 40)
        if n != 31
    ]
    rows += [make_raw_file(41, 1, page())]
    for feed_id in range(1, 12):
        for n in rng.sample(range(1, 7), rng.randrange(1, 7)):
            body = page(*_make_records(rng, rng.choice([5, 5, 5, 10, 1]), dirt=0.2))
            rows.append(
                make_raw_file(feed_id, n, body if rng.random() < 0.9 else body[:-3])
            )
    return rows


def _make_silver_files(rng):
    rows = [
        make_silver_file(1, n, _make_records(rng, n % 4, dirt=0)) for n in range(1, 30)
    ]
    rows += [
        make_silver_file(1, "combined.json", "["),
        make_silver_file(30, "combined.json", [make_raw_record()]),
    ]
    rows += [
        make_silver_file(31, 1, []),
        make_silver_file(32, 1, [make_raw_record(None)] * 3),
        make_silver_file(32, 2, []),
    ]
    rows += [
        make_silver_file(33, name, [make_raw_record(4)])
        for name in (1, "page_1_old.json")
    ]
    for batch_id, body in enumerate(
        ["", "[", "{}", "[1]", "[null]", "[] []"], start=40
    ):
        rows += [
            make_silver_file(batch_id, 1, [make_raw_record()]),
            make_silver_file(batch_id, 2, body),
        ]
    for batch_id in range(2, 16):
        rows += [
            make_silver_file(batch_id, n, _make_records(rng, 4, dirt=0.15))
            for n in (1, 2, 10)
        ]
    return rows
