"""Flatten saved JSON quality reports into a table of check results. Input rows have `file_name` and `body`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    inline,
    lit,
    struct,
    transform,
)

from clickmill.functions.json_fields import (
    variant_to_boolean,
    integer,
    member,
    parse_json_object,
    text,
)
from clickmill.functions.parsing import iso_time
from clickmill.functions.projection import expand_struct_once
from clickmill.schemas import CHECK_RESULTS

_REPORT_FIELDS = "stage: variant, generated_at: variant, overall_passed: variant, checks: array<variant>"


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the JSON reports under `path`, one row per file."""
    files = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("body")
    )


def check_results(reports: DataFrame) -> DataFrame:
    """Return one row per check in each parseable report.

    `verdict` is recomputed from the checks alone. It can differ from `stored_verdict`, since some writers count
    a profile entry, which has no pass/fail result, as a failed check.
    """
    parsed = reports.select(
        "file_name", inline(parse_json_object(col("body"), _REPORT_FIELDS))
    )
    checks = F.filter(
        transform("checks", _parse_check_entry),
        lambda entry: entry["check_name"].isNotNull(),
    )
    fields = parsed.withColumns(
        {"checks": checks, "generated_at": text(col("generated_at"))}
    )
    report_struct = struct(
        text(col("stage")).alias("stage"),
        iso_time(col("generated_at"), offset_required=False).alias("generated_at"),
        variant_to_boolean(col("overall_passed")).alias("stored_verdict"),
        array_min("checks.passed").alias("verdict"),
        "checks",
    )
    with_verdicts = fields.select("file_name", expand_struct_once(report_struct))
    return with_verdicts.select("*", inline("checks")).select(*CHECK_RESULTS.names)


def _parse_check_entry(entry: Column, index: Column) -> Column:
    return struct(
        (index + 1).alias("entry_no"),
        text(member(entry, "check")).alias("check_name"),
        coalesce(variant_to_boolean(member(entry, "passed")), lit(False)).alias(
            "passed"
        ),
        coalesce(
            *(integer(member(entry, name)) for name in ("actual_count", "total_rows"))
        ).alias("checked_rows"),
    )
