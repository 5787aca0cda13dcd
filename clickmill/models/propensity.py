"""Purchase propensity: the probability that a session converts, predicted at session start."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    struct,
)

from clickmill.functions.parsing import finite_or_null
from clickmill.functions.shop import (
    SESSION_KEY,
    department,
    has_session,
    event_time_if_type,
)
from clickmill.functions.times import timestamp_literal
from clickmill.models.scoring import fit_probability
from clickmill.operators.joins import join_aggregate
from clickmill.operators.ordered import KeyOrder, running_total
from clickmill.sources.scratch import materialise

# Pseudo-counts used to smooth rates estimated from few sessions towards the base rate.
_USER_PRIOR_SESSIONS = 5
_DEPARTMENT_PRIOR_SESSIONS = 200


def predict_purchase_propensity(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on events before `cutoff` and score the sessions that start at or after it.

    Features use only the events at session start and the user's session history as of that time.
    """
    sessions = materialise(_with_user_history(_build_session_features(events), events))
    is_train = col("started_at") < timestamp_literal(cutoff)
    purchased_before_cutoff = coalesce(
        col("bought_at") < timestamp_literal(cutoff), lit(False)
    )
    base_rate = (
        sessions.filter(is_train)
        .agg(avg(purchased_before_cutoff.cast("int")))
        .first()[0]
        or 0.0
    )

    def excess_rate(successes: Column, trials: Column, prior_trials: int) -> Column:
        return (successes - trials * base_rate) / (trials + prior_trials)

    department_rates = (
        sessions.filter(is_train)
        .groupBy("entry_l1")
        .agg(
            excess_rate(
                count_if(purchased_before_cutoff),
                count("*"),
                _DEPARTMENT_PRIOR_SESSIONS,
            ).alias("department_excess")
        )
    )
    sessions = join_aggregate(
        sessions, materialise(department_rates), "entry_l1", "left"
    )
    n_previous_sessions = col("sessions_so_far") - 1
    features = {
        "opens with a purchase": col("bought_at").eqNullSafe(col("started_at")),
        "opens with a cart": col("carted_at").eqNullSafe(col("started_at")),
        "log of the first price": log1p(greatest("entry_price", lit(0.0))),
        "first department converts": coalesce("department_excess", lit(0.0)),
        "user tends to buy": excess_rate(
            col("buying_so_far"), n_previous_sessions, _USER_PRIOR_SESSIONS
        ),
        "user tends to cart": excess_rate(
            col("carting_so_far"), n_previous_sessions, _USER_PRIOR_SESSIONS
        ),
        "user is little known": 1 / (n_previous_sessions + _USER_PRIOR_SESSIONS),
    }
    score = fit_probability(
        sessions.filter(is_train), features, purchased_before_cutoff
    )
    purchased = col("bought_at").isNotNull()
    return sessions.filter(~is_train).select(
        *SESSION_KEY, "started_at", purchased.alias("purchased"), score.alias("score")
    )


def _build_session_features(events: DataFrame) -> DataFrame:
    first_event = F.min(
        struct(
            "event_time",
            finite_or_null(col("price")).alias("price"),
            department().alias("l1"),
        )
    )
    return (
        events.filter(has_session())
        .groupBy(*SESSION_KEY)
        .agg(
            first_event["event_time"].alias("started_at"),
            first_event["price"].alias("entry_price"),
            first_event["l1"].alias("entry_l1"),
            F.min(event_time_if_type("cart")).alias("carted_at"),
            F.min(event_time_if_type("purchase")).alias("bought_at"),
        )
    )


def _with_user_history(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Add the user's running counts of sessions started, with a cart and with a purchase, as of each session start."""
    milestones = {
        "sessions_so_far": "started_at",
        "carting_so_far": "carted_at",
        "buying_so_far": "bought_at",
    }
    sessions = materialise(sessions)
    milestone_counts = (
        sessions.unpivot(
            "user_id", list(milestones.values()), "milestone", "event_time"
        )
        .filter(col("event_time").isNotNull())
        .groupBy("user_id", "event_time")
        .agg(
            *(
                count_if(col("milestone") == name).alias(name)
                for name in milestones.values()
            )
        )
    )
    running_totals = {
        total_col: running_total(name) for total_col, name in milestones.items()
    }
    history = KeyOrder(events, ["user_id"], ["event_time"]).scan(
        milestone_counts, **running_totals
    )
    started_at = col("event_time").alias("started_at")
    history_at_start = history.filter(col("started_at") > 0).select(
        "user_id", started_at, *running_totals
    )
    return join_aggregate(sessions, history_at_start, ["user_id", "started_at"])
