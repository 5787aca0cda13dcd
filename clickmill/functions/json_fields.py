"""Strict parsing of JSON records whose fields may be missing or have the wrong type.

Fields are declared as `variant` to preserve each value's JSON type: the string `"12"` is not a number, and a type
mismatch in one field does not invalidate the rest of the record.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
)

from clickmill.functions.parsing import finite_or_null

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse `text` into a one-record array if it is exactly one JSON object; otherwise return an empty array or null.

    Spark stops parsing after the first value and would accept trailing garbage. The text is therefore wrapped in an
    array and accepted only if the next element is a sentinel. The wrapper and sentinel use a random key so the input
    cannot spoof them. Extract the record with `explode` or `inline` to parse it once however many fields are used.
    """
    sentinel = f"m{uuid4().hex[:16]}"
    wrapped = concat(
        lit(f'{{"{sentinel}": ['), text, lit(f', {{"{sentinel}": true}}]}}')
    )
    parsed = from_json(
        wrapped,
        f"{sentinel} array<struct<{fields}, {sentinel} boolean>>",
        _STANDARD_JSON,
    )[sentinel]
    validated = F.filter(array(parsed), lambda records: get(records, 1)[sentinel])
    return array_compact(
        transform(validated, lambda records: records[0].dropFields(sentinel))
    )


def text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def variant_to_boolean(value: Column) -> Column:
    return when(schema_of_variant(value) == "BOOLEAN", value.cast("boolean"))


def integer(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def number(value: Column) -> Column:
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        finite_or_null(value.try_cast("double")),
    )


def member(value: Column, name: str) -> Column:
    """Return a field of a JSON object, or null if the field is missing or the value is not an object."""
    return try_variant_get(value, f"$.{name}", "variant")
