"""Churn prediction for existing users."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    floor,
    log1p,
    when,
)

from clickmill.functions.shop import is_event_type
from clickmill.functions.times import timestamp_literal, seconds_between
from clickmill.models.scoring import fit_probability
from clickmill.sources.scratch import materialise

_DAY_SECONDS = 86_400
_HALF_LIVES_IN_DAYS = (7, 28)


def predict_churn(
    events: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(days=14)
) -> DataFrame:
    """Predict the probability that each user seen before `cutoff` has no events in the following `horizon`.

    The model is trained on a snapshot from one horizon earlier, so all its labels are observed by the cutoff.
    """
    features = {
        "log of days away": log1p("days_away"),
        "log of days known": log1p("days_known"),
        "log of active days": log1p("active_days"),
        "log of events per active day": log1p(col("event_count") / col("active_days")),
        "has bought": col("has_bought"),
        **{
            f"log of activity, halving in {days} days": log1p(f"activity_{days}")
            for days in _HALF_LIVES_IN_DAYS
        },
    }
    examples = materialise(_build_user_examples(events, cutoff - horizon, horizon))
    score = fit_probability(examples, features, col("churned"))
    return _build_user_examples(events, cutoff, horizon).select(
        "user_id", "last_seen", "churned", score.alias("score")
    )


def _build_user_examples(
    events: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build per-user features from activity before the cutoff, with a churn label for the following horizon."""
    day_offset = floor(
        seconds_between(timestamp_literal(cutoff), col("event_time")) / _DAY_SECONDS
    )
    daily_activity = (
        events.filter(col("event_time") < timestamp_literal(cutoff + horizon))
        .groupBy("user_id", when(day_offset < 0, -day_offset).alias("age"))
        .agg(
            F.max("event_time").alias("last"),
            count("*").alias("events"),
            count_if(is_event_type("purchase")).alias("bought"),
        )
    )
    age = col("age")
    is_before_cutoff = age.isNotNull()
    return (
        daily_activity.groupBy("user_id")
        .agg(
            F.max(when(is_before_cutoff, col("last"))).alias("last_seen"),
            bool_and(is_before_cutoff).alias("churned"),
            F.min(age).alias("days_away"),
            F.max(age).alias("days_known"),
            count(age).alias("active_days"),
            F.sum(when(is_before_cutoff, col("events"))).alias("event_count"),
            bool_or(is_before_cutoff & (col("bought") > 0)).alias("has_bought"),
            *(
                F.sum(F.pow(0.5, age / half_life)).alias(f"activity_{half_life}")
                for half_life in _HALF_LIVES_IN_DAYS
            ),
        )
        .filter(col("active_days") > 0)
    )
