"""Projection helpers that avoid re-evaluating expensive column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, transform


def expand_struct_once(record: Column) -> Column:
    """Expand a struct's fields into columns in a `select`, evaluating the struct only once.

    Catalyst pushes a filter below a plain projection by copying the expressions it references, so the input would
    be parsed once for the filter and again for the result. Using a generator blocks this predicate pushdown.
    """
    return inline(array(record))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
