"""Generate a small data folder of mostly edge-case rows. All data, including the corrupted text, is synthetic.

Values are sampled from short lists, so ties, duplicates and boundary values are frequent. One user and one product are hot keys.
"""

import json
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from clickmill import schemas
from tests.support import START, event_id, save

# Offsets from midnight, on both sides of the one-minute and 30-minute thresholds and of the DST gap.
SECONDS = (
    0,
    0.25,
    30,
    60,
    60.000001,
    1860,
    3660.000001,
    7199,
    9000,
    10800,
    86399.999999,
)
DAYS = (-15, 0, 0, 0, 1, 2, 7, 8, 35)

USERS = (7,) * 12 + tuple(range(2**40, 2**40 + 20)) + (-3,)
PRODUCTS = (1,) * 6 + (2, 3, 4, 5, 10, -6, 2**62)
CATEGORY_IDS = (10,) * 8 + (11, 12, 13, -14, 2**63 - 1, None)
CODES = ("garden.tools",) * 4 + (
    "garden",
    "home.lamps.led",
    "unknown",
    "",
    "a.",
    ".b",
    "é.z",
    "\U0001f600.￿",
)
BRANDS = ("acme",) * 12 + ("unknown", "", "Zed", "ångström", "x" * 1000)
PRICES = (5.0,) * 10 + (7.5, 7.5, 19.995, 0.0, -2.125, None, nan, inf, -inf)
TYPES = ("view",) * 5 + (
    "cart",
    "cart",
    "purchase",
    "purchase",
    "remove_from_cart",
    "",
    "View",
    None,
)

RAW_VALUES = {
    "event_time": (
        *("2024-03-10 02:30:00 UTC",) * 4,
        "2024-03-10T02:30:00Z",
        " 2024-03-10 08:00:00+05:30\t",
        "2024-03-09T23:59:59.9999999-01:00",
        "2024-03-14 00:00:00.50",
        "2024-02-30 00:00:00 UTC",
        "2024-03-10 24:00:00",
        "2024-03-10",
        "",
        None,
    ),
    "event_type": ("view", " VIEW ", "cart", "purchase", "\tview", "  ", None),
    "product_id": (
        "1",
        "1",
        "+01",
        " 2\n",
        "-6",
        "1.0",
        "9223372036854775808",
        "p1",
        None,
    ),
    "category_id": ("10", "10", "9223372036854775807", "1e3", "", None),
    "category_code": ("garden.tools", "Garden.Tools ", "a,b", "", None),
    "brand": ("acme", "ACME", "ÅNGSTRÖM", " acme", 'the "best"', " ", None),
    "price": (
        "5",
        "5.00",
        "500e-2",
        ".5",
        "-2.",
        "12,99",
        "NaN",
        "1e999",
        "5d",
        "",
        None,
    ),
    "user_id": ("7", "7", "007", "1099511627776", " 7", None),
    "user_session": ("s", "S ", "", None),
}


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    events = [_random_event(rng) for _ in range(900)]
    events += [
        events[0] | {"user_id": 7, "product_id": 1, "user_session": "s0"}
    ] * 120 + rng.sample(events, 40)
    events.append(events[1] | {"product_id": 99, "user_id": 99, "user_session": None})
    versions = _random_versions(rng)
    ingestion_dates = [START.date() + timedelta(days) for days in (0, 1, 2, 5)]
    tables = {
        "export_lines": _random_export_lines(rng),
        "landed_events": [_random_raw_row(rng) for _ in range(200)],
        "bronze_events": [
            row | {"ingestion_date": rng.choice(ingestion_dates)}
            for row in [_random_raw_row(rng) for _ in range(150)] * 2
        ],
        "silver_events": events,
        "gold_users": [
            _random_user(rng, user_id) for user_id in sorted(set(USERS))[:-3]
        ],
        "gold_categories": _make_categories(),
        "gold_products": versions,
        "gold_facts": _random_facts(rng, events, versions),
        "run_log_lines": [
            {
                "site": rng.choice("aaab"),
                "line_no": line_no,
                "line": _random_log_line(rng),
            }
            for line_no in range(300)
        ],
        "quality_reports": [
            {"file_name": f"{index}.json", "body": _random_report(rng)}
            for index in range(60)
        ],
    }
    for name, rows in tables.items():
        save(folder / f"{name}.parquet", rows, schemas.DATA_FOLDER_SCHEMAS[name])
    return str(folder)


def _random_time(rng: Random, day_offsets: tuple[int, ...] = DAYS) -> datetime:
    return START + timedelta(days=rng.choice(day_offsets), seconds=rng.choice(SECONDS))


def _random_product_state(rng: Random) -> dict:
    return {
        "category_id": rng.choice(CATEGORY_IDS),
        "brand": rng.choice(BRANDS),
        "price": rng.choice(PRICES),
    }


def _random_event(rng: Random) -> dict:
    event_time = _random_time(rng)
    user_id = rng.choice(USERS)
    return _random_product_state(rng) | {
        "event_time": event_time,
        "event_type": rng.choice(TYPES),
        "product_id": rng.choice(PRODUCTS),
        "category_code": rng.choice(CODES),
        "user_id": user_id,
        "user_session": rng.choice(
            (f"s{user_id // 2}",) * 5 + (f"t{user_id // 3}", "", None)
        ),
        "event_date": event_time.date(),
    }


def _random_raw_row(rng: Random) -> dict:
    return {name: rng.choice(values) for name, values in RAW_VALUES.items()}


def _random_export_lines(rng: Random) -> list[dict]:
    valid_fields = (
        "x",
        "007",
        " Mixed ",
        "",
        '""',
        '"a,b"',
        '"say ""hi"""',
        'in"side',
        "é\\",
        ' "late"',
    )
    malformed_fields = ('"open', '"closed"early')
    lines = [
        ",".join(
            rng.choices(
                valid_fields * 6 + malformed_fields, k=rng.choice((9, 9, 9, 9, 8, 10))
            )
        )
        for _ in range(150)
    ]
    lines += ["", " ", ",".join(schemas.EVENT_COLUMNS), "," * 8, lines[0]]
    return [
        {"file_name": f"{line_no % 3}.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines)
    ]


def _random_user(rng: Random, user_id: int) -> dict:
    first_event_ts = _random_time(rng, (-60, -40, -15, 0, 7))
    return {
        "user_id": user_id,
        "first_event_date": first_event_ts.date(),
        "first_event_ts": first_event_ts,
    }


def _make_categories() -> list[dict]:
    rows = [
        (10, "garden.tools", "garden", "tools"),
        (10, "garden", "Garden", None),
        (11, "unknown", "unknown", "unknown"),
        (12, "former.code", None, "code"),
        (99, "retired.one", "retired", "one"),
        (None, "no.id", "no", "id"),
    ]
    return [dict(zip(schemas.CATEGORIES.names, row, strict=True)) for row in rows]


def _random_versions(rng: Random) -> list[dict]:
    """Generate mostly contiguous SCD2 versions, with some gaps, overlaps, inverted intervals and wrong is_current flags."""
    day_offsets = (-62, -55, -48, -41, -28, -15, 0)
    versions = []
    for product_id, count in {1: 60, 2: 6, 3: 1, 4: 5, -6: 4, 77: 3}.items():
        starts = sorted({_random_time(rng, day_offsets) for _ in range(count)})
        for start, next_start in zip(starts, [*starts[1:], None], strict=True):
            end = rng.choice(
                (next_start,) * 8
                + (
                    None,
                    start,
                    _random_time(rng, day_offsets),
                    start + timedelta(minutes=1),
                )
            )
            interval = {
                "valid_from": start,
                "valid_to": end,
                "is_current": (end is None) != (rng.random() < 0.1),
            }
            versions.append(
                _random_product_state(rng)
                | interval
                | {"product_sk": len(versions) - 9, "product_id": product_id}
            )
    return versions


def _random_facts(rng: Random, events: list[dict], versions: list[dict]) -> list[dict]:
    """Generate facts for earlier dates and a sample of the events, with randomly assigned surrogate keys."""
    historical_events = [
        _random_event(rng)
        | {"event_time": _random_time(rng, (-56, -55, -48, -41, -28, -27))}
        for _ in range(300)
    ]
    surrogate_keys = (
        [version["product_sk"] for version in versions] + [None] * 5 + [12345] * 5
    )
    facts = [
        event
        | {
            "event_id": event_id(event),
            "product_sk": rng.choice(surrogate_keys),
            "price_at_event": event["price"],
            "event_date": (
                event["event_time"] - timedelta(hours=rng.choice((0,) * 9 + (5,)))
            ).date(),
        }
        for event in historical_events + rng.sample(events, 60)
    ]
    return facts + facts[:20]


def _random_log_line(rng: Random) -> str:
    start = _random_time(rng, (0, 1, 8)).isoformat() + rng.choice(
        ("+00:00",) * 6 + ("Z", "-03:30", "")
    )
    record = {
        "job_name": rng.choice(("cleaning",) * 8 + ("publish", "publish", None, 5)),
        "start_time": start,
        "end_time": rng.choice((start, start, "soon", None, 17)),
        "duration_seconds": rng.choice((1.5, 2, 2, 30.25, 1e-3, 0, -1, "3", None)),
        "status": rng.choice(("success",) * 4 + ("failed",) * 4 + ("FAILED", None)),
        "rows_processed": rng.choice((0, 10, 2**40, "10", 1.5, None)),
        "error_message": rng.choice((None, 'no "space"\nleft', "é", 404, {"code": 1})),
        "host": "unknown field",
    }
    record.pop(rng.choice([*record, *[None] * 20]), None)
    return _maybe_corrupt(rng, json.dumps(record))


def _random_report(rng: Random) -> str:
    check_results = (
        {"check": "row_count", "passed": True, "actual_count": 12},
        {"check": "primary_key_validation", "passed": False, "total_rows": 2**40},
        {"check": "null_validation", "passed": "true"},
        {"check": "schema_validation", "passed": True},
        {"check": 3, "passed": False},
        {
            "row_count": 5,
            "sampled": False,
            "columns": [{"column": "price", "null_count": 1}],
        },
        None,
    )
    report = {
        "stage": rng.choice(("silver", "silver", None, 4)),
        "generated_at": rng.choice(
            (
                "2024-03-10T02:30:00.000001+00:00",
                "2024-03-10T02:30:00-05:00",
                "today",
                None,
            )
        ),
        "checks": (
            rng.choices(check_results, k=rng.randrange(4))
            if rng.random() < 0.9
            else "none"
        ),
        "overall_passed": rng.choice((True, False, "yes", None)),
    }
    return _maybe_corrupt(rng, json.dumps(report, indent=2))


def _maybe_corrupt(rng: Random, text: str) -> str:
    return rng.choice(
        (text,) * 20
        + (text[:-1], text[:60], text[:60] + text, text + text, f"[{text}]", "", "null")
    )
