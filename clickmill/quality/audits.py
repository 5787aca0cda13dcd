"""Audits of the stored tables for rule violations and cross-table consistency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_distinct,
    count_if,
    lit,
    when,
)

from clickmill.functions.keys import event_id
from clickmill.functions.parsing import finite_or_null
from clickmill.functions.shop import EVENT_TYPES, has_session, is_event_type
from clickmill.functions.times import day_of
from clickmill.operators.history import PRODUCT, Entity, with_version_window_columns
from clickmill.operators.joins import join_aggregate, union_by_name
from clickmill.operators.ordered import following
from clickmill.operators.temporal import OUTCOMES, match_outcomes
from clickmill.sources.scratch import checkpoint


def get_event_rules() -> dict[str, Column]:
    """Return validity rules for Silver events. Cleaning does not enforce them, so violations can affect reports."""
    return {
        "known_event_type": is_event_type(*EVENT_TYPES),
        "has_session": has_session(),
        "has_category_id": col("category_id").isNotNull(),
        "no_empty_category_level": ~concat(
            lit("."), "category_code", lit(".")
        ).contains(".."),
        "positive_price": finite_or_null(col("price")) > 0,
        "filed_under_its_day": col("event_date") == day_of(col("event_time")),
    }


def count_history_violations(history: DataFrame, entity: Entity = PRODUCT) -> DataFrame:
    """Return the number of `violations` per entity and violated `rule` in an SCD Type 2 history."""
    valid_to = col("valid_to")
    next_start = col("next_start")
    current_count = count_if("is_current")
    rules = {
        "no_current": (current_count == 0).cast("bigint"),
        "many_current": when(current_count > 1, current_count),
        "flag_mismatch": count_if(col("is_current") != valid_to.isNull()),
        "empty_interval": count_if(valid_to <= col("valid_from")),
        "overlap": count_if(
            next_start.isNotNull() & (valid_to.isNull() | (valid_to > next_start))
        ),
        "gap": count_if(valid_to < next_start),
    }
    return (
        with_version_window_columns(history, entity, next_start=following("valid_from"))
        .groupBy(entity.key)
        .agg(*(count.alias(rule) for rule, count in rules.items()))
        .unpivot(entity.key, list(rules), "rule", "violations")
        .filter(col("violations") > 0)
    )


def find_category_conflicts(
    events: DataFrame, stored_categories: DataFrame
) -> DataFrame:
    """Return the events' category (id, code) pairs that have a null id, share an id, or are not yet stored."""
    pair_columns = ["category_id", "category_code"]
    pair_stats = events.groupBy(*pair_columns).agg(
        F.count("*").alias("event_count"),
        count_distinct("product_id").alias("product_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    pair_stats = checkpoint(pair_stats)
    id_stats = (
        union_by_name(
            [
                pair_stats.select("category_id", "event_count"),
                stored_categories.select("category_id"),
            ]
        )
        .groupBy("category_id")
        .agg(
            F.count("event_count").alias("codes"),
            bool_or(col("event_count").isNull()).alias("id_stored"),
        )
    )
    stored_pairs = (
        stored_categories.select(*pair_columns)
        .distinct()
        .withColumn("pair_stored", lit(True))
    )
    conflict_type = (
        when(col("category_id").isNull(), "null_id")
        .when(col("codes") > 1, "many_codes")
        .when(~col("id_stored"), "new_id")
        .when(col("pair_stored").isNull(), "new_code")
    )
    return (
        join_aggregate(pair_stats, id_stats, "category_id", "left")
        .join(stored_pairs, pair_columns, "left")
        .select(
            *pair_columns,
            conflict_type.alias("problem"),
            "event_count",
            "product_count",
            "first_seen",
            "last_seen"
        )
        .filter(col("problem").isNotNull())
    )


def compute_daily_match_rate(events: DataFrame, history: DataFrame) -> DataFrame:
    """Return the daily fraction of events that match exactly one product version, with counts per match outcome."""
    outcomes = match_outcomes(
        events.select("product_id", "event_time", "event_date"), history
    )
    counts = outcomes.groupBy("event_date").agg(
        F.count("*").alias("event_count"),
        *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES)
    )
    return counts.withColumn("match_rate", col("matched") / col("event_count"))


def count_daily_fact_mismatches(
    facts: DataFrame, history: DataFrame, users: DataFrame
) -> DataFrame:
    """Count the fact rows per `event_date` whose id, date, version, price or user is inconsistent with its source."""
    event_ts = col("event_time")
    is_resolved = col("product_id").isNotNull()
    mismatches = {
        "wrong_date": col("event_date") != day_of(event_ts),
        "before_first_seen": event_ts < col("first_event_ts"),
        "shared_id": col("is_shared"),
        "unresolved": ~is_resolved,
        "outside_version": (event_ts < col("valid_from"))
        | (event_ts >= col("valid_to")),
        "other_price": is_resolved & ~col("price_at_event").eqNullSafe(col("price")),
        "wrong_id": is_resolved
        & (col("event_id") != event_id(col("user_id"), col("product_id"), event_ts)),
    }
    duplicate_ids = (
        facts.groupBy("event_id")
        .agg((F.count("*") > 1).alias("is_shared"))
        .filter("is_shared")
    )
    return (
        join_aggregate(facts, duplicate_ids, "event_id", "left")
        .join(history, "product_sk", "left")
        .join(users, "user_id", "left")
        .groupBy("event_date")
        .agg(
            F.count("*").alias("fact_rows"),
            *(count_if(cond).alias(name) for name, cond in mismatches.items())
        )
    )
