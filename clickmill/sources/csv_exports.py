"""Parse the shop's CSV exports: one record per line, with headers and malformed lines anywhere in a file.

Spark's CSV reader parses unbalanced quotes heuristically and only recognises a header on the first line. Lines are
therefore read as text and validated against the pattern below, and only well-formed lines reach the CSV parser.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv
from pyspark.sql.types import StructType

from clickmill.functions.projection import expand_struct_once

# A field is either quoted, with embedded quotes doubled, or has no leading quote and ends at the next comma.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_PARSER_OPTIONS = {"escape": '"', "lineSep": "\n"}


def read_lines(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Read the files at `path` into `file_name` and `line` columns. By default, lines end with LF, CRLF or CR."""
    text_df = spark.read.text(path, lineSep=line_separator)
    return text_df.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line")
    )


def parse_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each well-formed line into a row of string columns. Empty fields become null; other values are unchanged."""
    valid_df = lines_df.filter(_is_content(schema) & _is_well_formed(schema))
    return valid_df.select(
        expand_struct_once(from_csv("line", schema.simpleString(), _PARSER_OPTIONS))
    )


def broken_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return lines with the wrong number of fields or an unterminated quoted field."""
    return lines_df.filter(_is_content(schema) & ~_is_well_formed(schema))


def _is_content(schema: StructType) -> Column:
    return ~col("line").isin("", ",".join(schema.names))


def _is_well_formed(schema: StructType) -> Column:
    return col("line").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
