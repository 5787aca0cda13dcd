"""Date and hour spines, so that reports include rows for periods with no activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    lit,
    make_dt_interval,
    sequence,
    unix_date,
)

from clickmill.functions.times import day_of


def generate_date_range(df: DataFrame, column: str, step: int = 1) -> DataFrame:
    """Generate dates from the column's minimum to its maximum, `step` days apart."""
    days = sequence(unix_date(F.min(column)), unix_date(F.max(column)), lit(step))
    epoch_days = df.agg(days.alias("days")).select(explode("days").alias("day"))
    return epoch_days.select(date_from_unix_date("day").alias(column))


def generate_hour_range(df: DataFrame, column: str) -> DataFrame:
    """Generate every hour from the minimum to the maximum of a column of hour-truncated timestamps."""
    min_hour, max_hour = F.min(column), F.max(column)
    days = sequence(unix_date(day_of(min_hour)), unix_date(day_of(max_hour)))
    hour = date_from_unix_date("day").cast("timestamp_ntz") + make_dt_interval(
        hours=col("hour")
    )
    return (
        df.agg(min_hour.alias("first"), max_hour.alias("last"), days.alias("days"))
        .select("first", "last", explode("days").alias("day"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .filter(hour.between(col("first"), col("last")))
        .select(hour.alias(column))
    )
