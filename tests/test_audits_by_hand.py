"""Boundary tests for audits and run-log reports, using small inputs and hand-computed expected results."""

import json
import math
from datetime import date, datetime

from tests.support import MINUTES_PER_DAY, at, event, fact, raw_event, version

MARCH_10, MARCH_11, MARCH_12 = (date(2024, 3, day) for day in (10, 11, 12))


def category(category_id: int | None, code: str, level_2: str = "unknown") -> dict:
    return {
        "category_id": category_id,
        "category_code": code,
        "category_l1": code,
        "category_l2": level_2,
    }


def run(start: str, status: str = "success", **fields) -> str:
    return json.dumps(
        {"job_name": "job", "start_time": start, "status": status, **fields}
    )


def log(*lines: str) -> list[dict]:
    return [
        {"site": "home", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def test_dq_schema_fails_only_on_missing_columns(ask):
    findings = ask("dq_schema")
    assert [row for row in findings if row[1] in ("price", "price_at_event")] == [
        ("bronze_events", "price", "double", "string", "wrong_type", True),
        ("gold_facts", "price", "double", None, "missing", False),
        ("gold_facts", "price_at_event", None, "double", "extra", False),
        ("landed_events", "price", "double", "string", "wrong_type", True),
        ("silver_events", "price", "double", "double", "ok", True),
    ]
    assert len(findings) == 9 + 10 + 10 + 13


def test_dq_type_conformance_treats_int64_overflow_and_empty_string_as_unparseable(ask):
    user_ids = [" +9223372036854775807\t", "9223372036854775808", "", None]
    rows = [raw_event(user_id=user_id, ingestion_date=MARCH_11) for user_id in user_ids]
    counts = ask("dq_type_conformance", bronze_events=rows)
    assert counts[-2:] == [
        (MARCH_11, "product_id", 0, 4, 0, None),
        (MARCH_11, "user_id", 1, 1, 2, ""),
    ]


def test_dq_category_conflicts_reports_first_matching_conflict_type(ask):
    id_code_pairs = [(None, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "b"), (4, "a")]
    events = [
        event(0, category_id=key, category_code=code) for key, code in id_code_pairs
    ]
    events.append(event(9, category_id=2, category_code="a", product_id=2))
    existing_categories = [category(key, "a") for key in (None, 1, 3, 4)]
    assert ask(
        "dq_category_conflicts",
        silver_events=events,
        gold_categories=existing_categories,
    ) == [
        (None, "a", "null_id", 1, 1, at(0), at(0)),
        (1, "a", "many_codes", 1, 1, at(0), at(0)),
        (1, "b", "many_codes", 1, 1, at(0), at(0)),
        (2, "a", "new_id", 2, 2, at(0), at(9)),
        (3, "b", "new_code", 1, 1, at(0), at(0)),
    ]


def test_dq_value_rules_counts_nulls_as_violations(ask):
    events = [event(0, price=0.01), event(0, price=0.0, category_code="a.")]
    events += [event(MINUTES_PER_DAY, price=math.nan, event_date=MARCH_10)]
    events += [
        event(0, price=None, event_type=None, user_session=None, category_id=None),
        event(0, user_session=""),
    ]
    assert {
        rule: count for _, _, rule, count in ask("dq_value_rules", silver_events=events)
    } == {
        "filed_under_its_day": 1,
        "has_category_id": 1,
        "has_session": 2,
        "known_event_type": 1,
        "no_empty_category_level": 1,
        "positive_price": 3,
    }


def test_silver_load_reconciliation_treats_one_day_delay_as_on_time(ask):
    first_load = [
        raw_event(0),
        raw_event(0, brand="ACME "),
        raw_event(-1),
        raw_event(2 * MINUTES_PER_DAY),
        raw_event(user_id="x"),
    ]
    rows = [row | {"ingestion_date": MARCH_11} for row in first_load] + [
        raw_event(-1, ingestion_date=MARCH_12)
    ]
    assert ask("silver_load_reconciliation", bronze_events=rows) == [
        (MARCH_11, 5, 1, 1, 0, 3, 1, 1, 2),
        (MARCH_12, 1, 0, 0, 1, 0, 0, 0, None),
    ]


def test_load_drift_flags_only_changes_above_ten_percentage_points(ask):
    missing_counts = {MARCH_10: 7, MARCH_11: 8, date(2024, 5, 1): 6}
    brands_by_day = {
        day: [" "] * count + ["unknown"] * (10 - count)
        for day, count in missing_counts.items()
    }
    rows = [
        raw_event(brand=brand, ingestion_date=day)
        for day in brands_by_day
        for brand in brands_by_day[day]
    ]
    assert [
        row[2:] for row in ask("load_drift", bronze_events=rows) if row[1] == "brand"
    ] == [
        (10, 7, 0.7, None, False),
        (10, 8, 0.8, 0.7, False),
        (10, 6, 0.6, 0.75, True),
    ]


def test_fact_audit_counts_each_violation_type(ask):
    facts = [fact(5, 1), fact(5, 1, event_date=MARCH_11), fact(4, None), fact(9, 1)]
    facts.append(fact(6, 1, price=None, product_id=2))
    users = [{"user_id": 100, "first_event_date": MARCH_10, "first_event_ts": at(5)}]
    assert ask(
        "fact_audit",
        gold_facts=facts,
        gold_products=[version(1, 5, 9)],
        gold_users=users,
    ) == [
        (MARCH_10, 4, 0, 1, 1, 1, 1, 1, 1),
        (MARCH_11, 1, 1, 0, 1, 0, 0, 0, 0),
    ]


def test_dim_categories_upsert_prefers_known_then_latest_then_smallest_code(ask):
    observations = [
        (9, 1, "unknown"),
        (0, 2, "a"),
        (1, 2, "z.x"),
        (1, 2, "y..x"),
        (0, 4, ""),
        (0, None, "a"),
    ]
    events = [
        event(minutes, category_id=key, category_code=code)
        for minutes, key, code in observations
    ]
    existing_categories = [
        category(1, "a"),
        category(2, "a"),
        category(3, "a", "edited"),
        category(None, "a"),
    ]
    assert ask(
        "dim_categories_upsert",
        silver_events=events,
        gold_categories=existing_categories,
    ) == [
        (1, "a", "a", "unknown", "unchanged"),
        (2, "y..x", "y", "", "updated"),
        (3, "a", "a", "unknown", "updated"),
        (4, "", "", "unknown", "inserted"),
    ]


def test_run_log_job_health_groups_by_utc_week_and_keeps_last_line_per_run(ask):
    timed_runs = [
        run(
            f"2024-03-11T0{n}:00:00Z",
            duration_seconds=n,
            rows_processed=20 if n < 3 else None,
        )
        for n in range(5)
    ]
    lines = log(
        run("2024-03-11T00:30:00+01:00"),
        run("2024-03-10T23:30:00Z", "failed"),
        *timed_runs,
    )
    assert ask("run_log_job_health", run_log_lines=lines) == [
        ("job", date(2024, 3, 4), 1, 1, 1, None, None, None),
        ("job", MARCH_11, 5, 0, 0, 2, 4, 4),
    ]


def test_run_log_outages_ignores_other_statuses_and_includes_ongoing_outages(ask):
    statuses = ["failed", "skipped", "failed", "success", "failed"]
    lines = log(
        *(
            run(f"2024-03-10T0{n}:00:00Z", status, error_message=f"e{n}")
            for n, status in enumerate(statuses)
        )
    )
    assert ask("run_log_outages", run_log_lines=lines) == [
        ("home", "job", at(0), 2, "e0", at(180), 10_800),
        ("home", "job", at(240), 1, "e4", None, None),
    ]


def test_skips_malformed_json_records(ask):
    # Synthetic corruption. Some cases target the JSON wrapper that the parser adds around each record.
    suffixes = [
        '], "x": [1',
        '], "complete": true}',
        "]}",
        ", {}",
        ", {}]}",
        '], "values": [{}',
        ",",
        " x",
        "",
    ]
    checks = [{"check": "c", "passed": True}]
    report = json.dumps(
        {"stage": "s", "generated_at": "2024-03-10T00:00:00", "checks": checks}
    )
    wrapper_injection = f'], "values": [{run("2024-03-11T00:00Z")}'
    lines = log(
        *(run(f"2024-03-10T0{n}:00:00Z") + suffix for n, suffix in enumerate(suffixes)),
        wrapper_injection,
    )
    reports = [{"file_name": suffix, "body": report + suffix} for suffix in suffixes]
    assert [row[2] for row in ask("run_log_ingest", run_log_lines=lines)] == [
        at(8 * 60)
    ]
    assert [
        row[0] for row in ask("quality_report_history", quality_reports=reports)
    ] == [""]


def test_parses_basic_and_extended_iso_timestamps_and_decimal_comma(ask):
    timestamps = [
        "2024-01-01T00:00:00,5+01:00",
        "20240101T000000Z",
        "20240102T0304-0130",
        "20240230T000000Z",
    ]
    lines = log(*map(run, timestamps))
    assert [row[2] for row in ask("run_log_ingest", run_log_lines=lines)] == [
        datetime(2023, 12, 31, 23, 0, 0, 500_000),
        datetime(2024, 1, 1),
        datetime(2024, 1, 2, 4, 34),
    ]
