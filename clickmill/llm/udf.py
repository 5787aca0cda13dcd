"""Shared Arrow UDF wrapper that operators use to apply a Python function to a text column."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from clickmill.llm.text import text_or_empty


def apply_text_udf(
    func: Callable[..., Any],
    return_type: pa.DataType,
    text_col: str,
    *extra_cols: Column | str
) -> Column:
    """Apply `func(text, *extra_values)` to each row in Arrow batches. Text is passed as UTF-8 bytes, empty if null."""

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in rows], return_type
        )

    return arrow_udf(apply, from_arrow_type(return_type))(
        text_or_empty(text_col).cast("binary"), *extra_cols
    )
