"""Column expressions for processing document text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    btrim,
    coalesce,
    col,
    get,
    length,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from clickmill.functions.projection import let

WHITE_SPACE = " \t\n\x0b\f\r"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, f"[{WHITE_SPACE}]"), "")


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def strip_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only. Pure ASCII text uses `lower`, which is much faster than `translate`."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def running_totals(numbers: Column) -> Column:
    """Compute the prefix sums of an array. Doubling the stride on each pass avoids the quadratic cost of appending."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            totals,
            lambda total, index: total + coalesce(get(totals, index - stride), lit(0)),
        )

    def get_levels(values: Column) -> Column:
        return sequence(lit(0), log2(size(values) + 1).cast("int"))

    return let(numbers, lambda values: aggregate(get_levels(values), values, scan_step))
