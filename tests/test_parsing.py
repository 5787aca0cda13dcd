"""Tests for the strict parsers. The malformed inputs are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from clickmill import schemas
from clickmill.functions import parsing
from clickmill.session import setting
from tests.support import frame


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(spark, request):
    with setting(spark, "spark.sql.ansi.enabled", request.param):
        yield


def assert_parses(spark, parser, valid_cases: dict, invalid_inputs: list) -> None:
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "", " ", None])
    input_df = frame(
        spark, [{"text": text} for text in expected], schemas.table(text=schemas.TEXT)
    )
    assert (
        dict(input_df.repartition(1).select("text", parser(col("text"))).collect())
        == expected
    )


def test_parses_event_timestamps(spark):
    valid_cases = {
        "2024-03-10 02:30:00 UTC": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "\t2024-03-10T02:30:00Z \r\n": datetime(2024, 3, 10, 2, 30),
        "                2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00+05:45": datetime(2024, 3, 9, 20, 45),
        "2024-12-31 23:30:00.5-00:30": datetime(2025, 1, 1, 0, 0, 0, 500000),
        "2024-02-29 23:59:59.9999999 UTC": datetime(2024, 2, 29, 23, 59, 59, 999999),
    }
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "2024-13-01 00:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 02:30:60",
        "2024-03-10 02:30",
        "2024-3-10 02:30:00",
        "2024-03-10 02:30:00 CET",
        "2024-03-10 02:30:00+25:00",
        " 2024-03-10 02:30:00",
        "0000-00-00 00:00:00",
        "2024",
        "now",
    ]
    assert_parses(spark, parsing.event_time, valid_cases, invalid_inputs)


def test_iso_timestamps_require_utc_offset(spark):
    valid_cases = {
        "2024-03-10T02:30:00.000001Z": datetime(2024, 3, 10, 2, 30, 0, 1),
        "2024-03-10T02:30:00-03:30": datetime(2024, 3, 10, 6),
        "2024-03-10T02:30:00+0130": datetime(2024, 3, 10, 1),
        "2024-03-10T02:30+02": datetime(2024, 3, 10, 0, 30),
    }
    assert_parses(
        spark,
        parsing.iso_time,
        valid_cases,
        ["2024-03-10T02:30:00", "2024-03-10T02:30:00 UTC", "2024-03-10Z"],
    )


def test_parses_integers(spark):
    valid_cases = {
        "007": 7,
        " +7\t": 7,
        "-0": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid_inputs = [
        "9223372036854775808",
        "7.0",
        "7e0",
        "7L",
        "0x7",
        "- 7",
        "+",
        "\x017",
        " 7",
        "٧",
    ]
    assert_parses(
        spark, parsing.whole_number, valid_cases | {"0" * 30 + "7": 7}, invalid_inputs
    )


def test_parses_decimal_numbers(spark):
    valid_cases = {
        "19.99": 19.99,
        " 1999e-2 ": 19.99,
        "-.5": -0.5,
        "+5.": 5.0,
        "0": 0.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "12,99",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "5d",
        "5f",
        "0x1p3",
        "1e",
        ".",
        "tbd",
    ]
    assert_parses(spark, parsing.decimal_number, valid_cases, invalid_inputs)
