"""Strict parsers for raw strings. Malformed input returns null regardless of ANSI mode.

Spark's casts are too permissive: they accept `2024` as a timestamp and `NaN` or `12d` as a price. Each parser
therefore validates against a regex first. Leading and trailing ASCII whitespace is ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from clickmill.functions.projection import let
from clickmill.functions.times import span

_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR = r"(?:[01]\d|2[0-3])"
_CLOCK = rf"{_HOUR}:[0-5]\d:[0-5]\d(?:\.\d++)?"

EVENT_TIME = rf"\A\s*+({_DAY}[ T]{_CLOCK})(?: UTC|Z|[+-]{_HOUR}:[0-5]\d)?\s*+\z"
ISO_OFFSET = rf"(?:Z|[+-]{_HOUR}(?::?[0-5]\d)?)"
ISO_LOCAL_TIME = rf"{_DAY}[T ]{_HOUR}:[0-5]\d(?::[0-5]\d(?:\.\d++)?)?"
ISO_BASIC_FORMAT = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)"
WHOLE_NUMBER = r"\A\s*+[+-]?\d++\s*+\z"
DECIMAL_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def event_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` to UTC, allowing a `T` separator, fractional seconds and a time zone suffix."""
    return _parse_utc(text, EVENT_TIME)


def iso_time(text: Column, offset_required: bool = True) -> Column:
    """Parse an ISO 8601 calendar date and time to UTC. If the offset is optional and missing, UTC is assumed.

    The basic format (e.g. `20240101T120000Z`) is first normalised to the extended format, and a decimal comma to a dot.
    """
    extended = regexp_replace(text, rf"{ISO_BASIC_FORMAT}(\d\d)", "$1-$2-$3T$4:$5:$6")
    normalised = replace(
        regexp_replace(extended, ISO_BASIC_FORMAT, "$1-$2-$3T$4:$5"), lit(","), lit(".")
    )
    pattern = rf"\A({ISO_LOCAL_TIME}){ISO_OFFSET}{'' if offset_required else '?'}\z"
    return let(normalised, lambda value: _parse_utc(value, pattern))


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent as a double."""
    return when(text.rlike(DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)


def _parse_utc(text: Column, pattern: str) -> Column:
    """Parse the local timestamp in the pattern's first capture group and subtract the trailing UTC offset."""
    local_time = regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")
    # Fast path: most timestamps have a UTC suffix, so skip searching them for a plus sign or a third hyphen.
    has_utc_suffix = text.endswith(" UTC") | text.endswith("+00:00")
    has_offset = ~has_utc_suffix & (
        text.contains("+") | (substring_index(text, "-", 3) != text)
    )
    return local_time - when(has_offset, _parse_offset(text)).otherwise(span(hours=0))


def _parse_offset(text: Column) -> Column:
    """Parse a trailing `+hh:mm`, `+hhmm` or `+hh` offset as an interval. Zero padding supplies minutes for `+hh`."""
    hhmm = regexp_replace(
        concat(text, lit("00")), r"(?s)\A.*([+-]\d\d):?(\d\d).*", "$1$2"
    ).try_cast("int")
    return make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)
