"""Daily purchase forecasts per department: shop-wide level x weekday seasonality x department share."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lit,
    try_divide,
    weekday,
    when,
)

from clickmill.functions.shop import department, is_event_type, total
from clickmill.sources.scratch import materialise


def forecast_purchases(
    events: DataFrame, first_day: date, horizon_days: int = 7, history_weeks: int = 4
) -> DataFrame:
    """Return a `forecast` per department and day from `first_day` onwards, based on the preceding `history_weeks`.

    The output also includes `actual` purchases and a `baseline`, the daily mean over the history window. Each weekday
    uses a trimmed mean that drops its highest and lowest week, so a sale or an outage does not skew the forecast.
    """
    daily = materialise(
        events.filter(is_event_type("purchase"))
        .groupBy(department().alias("category_l1"), "event_date")
        .count()
    )
    history_days = 7 * history_weeks
    day, count = col("event_date"), col("count")
    in_history = day.between(
        first_day - timedelta(history_days), first_day - timedelta(1)
    )
    n_weeks = F.count("*")
    trimmed_mean = when(
        n_weeks > 2, (F.sum(count) - F.max(count) - F.min(count)) / (n_weeks - 2)
    ).otherwise(avg(count))
    weekday_means = (
        daily.filter(in_history)
        .groupBy(day)
        .agg(F.sum(count).alias("count"))
        .groupBy(weekday(day).alias("weekday"))
        .agg(trimmed_mean.alias("shop"))
    )
    department_share = try_divide(
        "recent", daily.agg(total(when(in_history, count))).scalar()
    )
    return (
        daily.filter(day < first_day)
        .groupBy("category_l1")
        .agg(total(when(in_history, count)).alias("recent"))
        .withColumn(
            "event_date",
            explode(
                lit([first_day + timedelta(offset) for offset in range(horizon_days)])
            ),
        )
        .withColumn("weekday", weekday(day))
        .join(weekday_means, "weekday", "left")
        .join(daily, ["category_l1", "event_date"], "left")
        .select(
            "category_l1",
            day.alias("forecast_date"),
            coalesce(count, lit(0)).alias("actual"),
            (col("recent") / history_days).alias("baseline"),
            coalesce(col("shop") * department_share, lit(0.0)).alias("forecast"),
        )
    )
