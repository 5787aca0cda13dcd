"""SCD Type 2 history from an event log: every version of an entity's attributes, valid in [valid_from, valid_to).

The same rules apply to building, merging and restating:

- An entity has one state per timestamp. Conflicts resolve to the maximum state, regardless of row order.
- A state starts a new version if it is the first, differs from the previous state, or the previous state contains
  a null, since nulls are never treated as equal.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from clickmill.functions.keys import version_key
from clickmill.functions.times import timestamp_literal
from clickmill.operators.joins import join_aggregate, bloom_prefilter, union_by_name
from clickmill.operators.ordered import (
    KeyOrder,
    RunningColumn,
    Scan,
    following,
    previous,
    running_total,
)
from clickmill.sources.scratch import materialise, materialise_with_metrics


@dataclass(frozen=True)
class Entity:
    """Column configuration for an SCD Type 2 entity. Conflicting states are compared by `attributes`, in order."""

    key: str
    attributes: tuple[str, ...]
    surrogate: str
    time: str = "event_time"

    @property
    def state(self) -> Column:
        return struct(*self.attributes)


PRODUCT = Entity(
    key="product_id",
    attributes=("price", "category_id", "brand"),
    surrogate="product_sk",
)


def build_history(events: DataFrame, entity: Entity = PRODUCT) -> DataFrame:
    """Build the full history from events. Each entity's versions are contiguous, and the last one is current."""

    def build_versions(df: DataFrame, scan: Scan) -> DataFrame:
        states = df.groupBy(entity.key, entity.time).agg(
            F.max(entity.state).alias("state")
        )
        changes = (
            scan(states, before=previous("state"))
            .filter(_starts_new_version(entity))
            .drop("before")
        )
        return _to_version_rows(
            scan(changes, valid_to=following(entity.time)),
            _generate_surrogate_key(entity),
            entity,
        )

    versions = KeyOrder(events, [entity.key], [entity.time]).per_key(
        events, build_versions
    )
    attributes = [name for name in events.columns if name in entity.attributes]
    return versions.select(
        entity.surrogate,
        entity.key,
        *attributes,
        "valid_from",
        "valid_to",
        "is_current",
    )


def get_current_states(events: DataFrame, entity: Entity = PRODUCT) -> DataFrame:
    """Return each entity's current state with a single aggregation, without building the full history."""
    latest = events.groupBy(entity.key).agg(
        F.max(struct(entity.time, *entity.attributes)).alias("last")
    )
    return latest.select(
        entity.key,
        *(f"last.{name}" for name in events.columns if name in entity.attributes),
    )


def timeline(events: DataFrame, entity: Entity = PRODUCT) -> DataFrame:
    """Return each entity's versions, numbered from 1, with the previous values and the event count per version."""

    def number_changes(df: DataFrame, scan: Scan) -> DataFrame:
        states = df.groupBy(entity.key, entity.time).agg(
            F.max(entity.state).alias("state"), count("*").alias("event_count")
        )
        change = when(_starts_new_version(entity), struct("state", "before")).alias(
            "change"
        )
        changes = scan(states, before=previous("state")).select(
            entity.key, entity.time, "event_count", change
        )
        numbered = scan(
            changes, version_no=running_total(when(col("change").isNotNull(), 1))
        )
        return numbered.groupBy(entity.key, "version_no").agg(
            F.min(entity.time).alias("first_seen"),
            F.max(entity.time).alias("last_seen"),
            F.max("change").alias("change"),
            F.sum("event_count").alias("event_count"),
        )

    versions = KeyOrder(events, [entity.key], [entity.time]).per_key(
        events, number_changes
    )
    return versions.select(
        entity.key,
        "version_no",
        "first_seen",
        "last_seen",
        "change.state.*",
        *(
            col(f"change.before.{name}").alias(f"prev_{name}")
            for name in entity.attributes
        ),
        "event_count",
    )


def restate_history(
    history: DataFrame, events: DataFrame, entity: Entity = PRODUCT
) -> DataFrame:
    """Restate the history with a batch of events, including late-arriving ones.

    Existing versions keep their surrogate keys and `valid_from`, and take precedence over events with the same
    timestamp. Validity intervals are recomputed for entities with events; other entities pass through unchanged.
    """
    affected_keys = (
        events.select(entity.key).distinct().withColumn("affected", lit(True))
    )
    flagged = join_aggregate(history, affected_keys, entity.key, "left").select(
        *history.columns, "affected"
    )
    return _restate_affected_versions(
        flagged, events, _build_combined_key_order(history, events, entity), entity
    )


def get_earliest_event_times(events: DataFrame, entity: Entity = PRODUCT) -> DataFrame:
    """Return a materialised DataFrame with each entity's earliest event time in the batch as `since`."""
    return materialise(
        events.groupBy(entity.key).agg(F.min(entity.time).alias("since"))
    )


def filter_events_since(
    events: DataFrame, cutoffs: DataFrame, entity: Entity = PRODUCT
) -> DataFrame:
    """Return the events of the entities in `cutoffs` that occur at or after each entity's `since` time."""
    joined = bloom_prefilter(events, cutoffs, [entity.key]).join(cutoffs, entity.key)
    return joined.filter(col(entity.time) >= col("since")).select(*events.columns)


def rebuild_history_since(
    history: DataFrame, events: DataFrame, cutoffs: DataFrame, entity: Entity = PRODUCT
) -> DataFrame:
    """Rebuild each entity in `cutoffs` from its `since` time onwards. Earlier versions keep their `valid_from`.

    `cutoffs` is shaped like `get_earliest_event_times` output. `events` must be its exact `filter_events_since` result.
    """
    is_retained = col("since").isNull() | (col("valid_from") < col("since"))
    retained = history.join(cutoffs, entity.key, "left").filter(is_retained)
    flagged = retained.select(
        *history.columns, col("since").isNotNull().alias("affected")
    )
    return _restate_affected_versions(
        flagged, events, _build_combined_key_order(history, events, entity), entity
    )


def find_newly_covered_intervals(
    old_df: DataFrame, new_df: DataFrame, entity: Entity = PRODUCT
) -> DataFrame:
    """Return the intervals each version covers in `new_df` but not `old_df`. Events in them change surrogate key."""
    old_end = col("old.valid_to")
    new_end = col("valid_to")
    joined = new_df.join(
        old_df.select(entity.surrogate, struct(new_end).alias("old")),
        entity.surrogate,
        "left",
    )
    is_new_or_extended = (
        col("old").isNull()
        | (new_end > old_end)
        | (new_end.isNull() & old_end.isNotNull())
    )
    return (
        joined.filter(is_new_or_extended)
        .withColumn("valid_from", coalesce(old_end, "valid_from"))
        .drop("old")
    )


def repair_history_intervals(history: DataFrame, entity: Entity = PRODUCT) -> DataFrame:
    """Set each `valid_to` to the next version's `valid_from`, fixing gaps, overlaps and `is_current` flags."""
    repaired = with_version_window_columns(
        history.drop("valid_to"), entity, valid_to=following("valid_from")
    )
    return repaired.withColumn("is_current", col("valid_to").isNull()).select(
        *history.columns
    )


def get_latest_versions(history: DataFrame, entity: Entity = PRODUCT) -> DataFrame:
    """Return each entity's version with the latest `valid_from`, ignoring `is_current` and `valid_to`."""
    latest_version = max_by(
        struct(*history.columns), struct("valid_from", entity.surrogate)
    )
    latest = history.groupBy(entity.key).agg(latest_version.alias("version"))
    return latest.select(
        *(name if name == entity.key else f"version.{name}" for name in history.columns)
    )


def merge_history(
    history: DataFrame, events: DataFrame, entity: Entity = PRODUCT
) -> tuple[DataFrame, DataFrame]:
    """Merge new events into the history, and return the merged history and the excluded late events.

    An event is late if it is at or before the start of its entity's latest version. Only that version can change.
    """
    event_time = col(entity.time)
    watermark = col("anchor")
    bounds = union_by_name(
        [
            history.select(entity.key, "valid_from"),
            events.select(entity.key, event_time),
        ]
    ).groupBy(entity.key)
    bounds = bounds.agg(
        F.max("valid_from").alias("anchor"), F.max(event_time).alias("last_event")
    ).dropna()
    watermarks, metrics = materialise_with_metrics(bounds, horizon=F.max(watermark))
    # Most events are newer than every entity's watermark. Only the rest need to be shuffled for the join.
    may_be_late = event_time <= timestamp_literal(metrics["horizon"] or datetime.min)
    late_candidates = events.filter(may_be_late).join(watermarks, entity.key, "left")
    is_late = coalesce(event_time <= watermark, lit(False))
    on_time = union_by_name(
        [
            events.filter(~may_be_late),
            late_candidates.filter(~is_late).select(*events.columns),
        ]
    )
    is_affected = (col("valid_from") == watermark) & (col("last_event") > watermark)
    flagged = history.join(watermarks, entity.key, "left").select(
        *history.columns, is_affected.alias("affected")
    )
    merged = _restate_affected_versions(
        flagged, on_time, _build_combined_key_order(history, events, entity), entity
    )
    return merged, late_candidates.filter(is_late).select(*events.columns)


def with_version_window_columns(
    history: DataFrame, entity: Entity = PRODUCT, **columns: RunningColumn
) -> DataFrame:
    """Add window columns, such as `following("valid_from")`, over each entity's versions ordered by `valid_from`."""
    return KeyOrder(history, [entity.key], ["valid_from", entity.surrogate]).scan(
        history, **columns
    )


def _build_combined_key_order(
    history: DataFrame, events: DataFrame, entity: Entity
) -> KeyOrder:
    start_times = history.select(entity.key, col("valid_from").alias(entity.time))
    return KeyOrder(
        union_by_name([events.select(*start_times.columns), start_times]),
        [entity.key],
        [entity.time],
    )


def _restate_affected_versions(
    history: DataFrame, events: DataFrame, order: KeyOrder, entity: Entity
) -> DataFrame:
    """Merge the events into the versions flagged as `affected`, and pass the other versions through unchanged."""
    surrogate_key = entity.surrogate

    def rebuild_versions(df: DataFrame, scan: Scan) -> DataFrame:
        states = df.groupBy(entity.key, entity.time, surrogate_key).agg(
            F.max(entity.state).alias("state")
        )
        # Event rows have a null surrogate key, so they sort just before an existing version with the same timestamp.
        windowed = scan(
            states,
            ties=[surrogate_key],
            before=previous("state"),
            next_time=following(entity.time),
        )
        is_superseded = col("next_time").eqNullSafe(col(entity.time))
        changes = windowed.filter(
            col(surrogate_key).isNotNull()
            | (_starts_new_version(entity) & ~is_superseded)
        )
        intervals = scan(
            changes.drop("before", "next_time"),
            ties=[surrogate_key],
            valid_to=following(entity.time),
        )
        return _to_version_rows(
            intervals, coalesce(surrogate_key, _generate_surrogate_key(entity)), entity
        )

    is_affected = col("affected").eqNullSafe(True)
    existing = history.filter(is_affected).withColumnRenamed("valid_from", entity.time)
    columns = [entity.key, entity.time, *entity.attributes]
    restated = order.per_key(
        union_by_name(
            [existing.select(*columns, surrogate_key), events.select(*columns)]
        ),
        rebuild_versions,
    )
    return union_by_name([history.filter(~is_affected).drop("affected"), restated])


def _to_version_rows(
    intervals: DataFrame, surrogate_key: Column, entity: Entity
) -> DataFrame:
    return intervals.select(
        surrogate_key.alias(entity.surrogate),
        entity.key,
        "state.*",
        col(entity.time).alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def _generate_surrogate_key(entity: Entity) -> Column:
    return version_key(col(entity.key), col(entity.time))


def _starts_new_version(entity: Entity) -> Column:
    prev_state = col("before")
    return greatest(
        prev_state != col("state"),
        *(prev_state[name].isNull() for name in entity.attributes),
    )
