"""Window functions that stay parallel on skewed keys.

A Spark window sends all rows for a key to one task, and adaptive query execution cannot split it. `KeyOrder`
samples the data to detect hot keys that would overload a task and splits each into slices of consecutive rows.
The window then runs per slice, and state needed from other slices (an adjacent row, a running total) is passed
through a carry table with one row per slice. Other keys, and tables without hot keys, use a regular window.
Sampling affects only the partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from clickmill.functions.projection import expand_struct_once
from clickmill.sources.scratch import materialise

# Config key for the row count at or below which a key is never treated as hot.
HOT_KEY_ROWS = "spark.clickmill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

# These cap the sample at 2 million rows and the broadcast at 125,000 slices, regardless of table size.
_MAX_PARTITIONS = 25_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20

_SLICE_COLUMNS = ["_hot_key", "_slice"]

# A callable with the same signature as `KeyOrder.scan`.
Scan = Callable[..., DataFrame]


@dataclass(frozen=True)
class RunningColumn:
    """A window column that forward-fills the nearest non-null value, or backward-fills it if `ahead` is set."""

    value: Column
    ahead: bool = False

    def within(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Compute the partial result within a single slice."""
        return self._fold(self.value).over(
            self._frame(partition_by, order_by, Window.currentRow)
        )

    def summary(self, order_by: Sequence[str]) -> Column:
        """Return the per-slice aggregate that is propagated to other slices."""
        agg_func = min_by if self.ahead else max_by
        return agg_func(self.value, when(self.value.isNotNull(), struct(*order_by)))

    def carry(self, summary: Column) -> Column:
        """Compute the value carried into a slice, using a window over its key's slice summaries."""
        return self._fold(summary).over(self._frame(["_hot_key"], ["_slice"], -1))

    def result(self, partial: Column, carry: Column) -> Column:
        return coalesce(partial, carry)

    def _fold(self, values: Column) -> Column:
        return last(values, ignorenulls=True)

    def _frame(
        self, partition_by: Sequence[str], order_by: Sequence[str], end: int
    ) -> WindowSpec:
        # Reverse the sort order to look ahead, because Spark evaluates unbounded following frames in quadratic time.
        direction = desc if self.ahead else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, end)


class _OffsetColumn(RunningColumn):
    """A lag or lead column. The value is wrapped in a struct to distinguish a null value from a missing row."""

    def within(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        offset_func = lead if self.ahead else lag
        return offset_func(self.value).over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )

    def result(self, partial: Column, carry: Column) -> Column:
        return coalesce(partial, carry)["value"]


class _RunningTotal(RunningColumn):
    def summary(self, order_by: Sequence[str]) -> Column:
        return F.sum(self.value)

    def result(self, partial: Column, carry: Column) -> Column:
        return coalesce(partial, lit(0)) + coalesce(carry, lit(0))

    def _fold(self, values: Column) -> Column:
        return F.sum(values)


def previous(value: Column | str) -> RunningColumn:
    """Return the previous row's value (lag), or null for a key's first row."""
    return _OffsetColumn(struct(_to_column(value).alias("value")))


def following(value: Column | str) -> RunningColumn:
    """Return the next row's value (lead), or null for a key's last row."""
    return _OffsetColumn(struct(_to_column(value).alias("value")), ahead=True)


def latest(value: Column | str) -> RunningColumn:
    """Return the last non-null value at or before the current row (forward fill)."""
    return RunningColumn(_to_column(value))


def upcoming(value: Column | str) -> RunningColumn:
    """Return the first non-null value at or after the current row (backward fill)."""
    return RunningColumn(_to_column(value), ahead=True)


def running_total(value: Column | str) -> RunningColumn:
    """Return the cumulative sum through the current row, or 0 if all values so far are null."""
    return _RunningTotal(_to_column(value))


class KeyOrder:
    """A window partitioning and ordering that splits hot keys into slices.

    `reference_df` is counted and sampled eagerly. It only needs a similar distribution of keys and sort values to
    the rows being scanned, so pass a stored table rather than an aggregate of it. An instance can be reused across
    scans. Pass `row_count`, even as an estimate, to skip the count.

    If `num_tasks` is set, `scan` shuffles into exactly that many partitions, and a key is hot if it exceeds one
    task's share of the rows. Otherwise, both depend on the session's shuffle partition and core counts.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        num_tasks: int | None = None,
        row_count: int | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order_by)
        self.tasks = num_tasks
        if row_count is None:
            row_count = reference_df.count()
        self._cuts, self._most_cuts = _find_slice_boundaries(
            reference_df, row_count, self.keys, self.order, num_tasks
        )

    @property
    def is_sliced(self) -> bool:
        return self._cuts is not None

    def scan(
        self, rows: DataFrame, ties: Sequence[str] = (), **columns: RunningColumn
    ) -> DataFrame:
        """Add running columns to `rows`, using the columns in `ties` as sort tiebreakers.

        If there are hot keys, `rows` is read twice. Rows with the same key and sort values stay in one slice, so
        heavily duplicated rows must be aggregated first: see `per_key`.
        """
        if not self.is_sliced:
            return self._scan_whole_keys(self._dealt(rows), ties, **columns)
        order_by = [*self.order, *ties]
        sliced = self.with_slice(rows)
        partials = {
            name: spec.within([*self.keys, "_slice"], order_by)
            for name, spec in columns.items()
        }
        results = [
            spec.result(col(name), col("_carry")[name]).alias(name)
            for name, spec in columns.items()
        ]
        carries = broadcast(self._carries(sliced, order_by, columns))
        repartitioned = self._dealt(sliced, "_slice")
        return (
            repartitioned.withColumns(partials)
            .join(carries, _SLICE_COLUMNS, "left")
            .select(*rows.columns, *results)
        )

    def per_key(
        self, rows: DataFrame, transform: Callable[[DataFrame, Scan], DataFrame]
    ) -> DataFrame:
        """Apply `transform(rows, scan)`, a chain of aggregations and scans that processes each key independently.

        Regular keys are shuffled once, by key, for the whole chain. Hot keys are processed separately, so that
        partial aggregation reduces their rows before the shuffle and scans slice the remaining rows.
        """
        if not self.is_sliced:
            return transform(rows.repartition(*self.keys), self._scan_whole_keys)
        hot_keys = broadcast(self._cuts.select("_key"))
        hot_df, regular_df = (
            rows.join(hot_keys, self._same_key(), how)
            for how in ("left_semi", "left_anti")
        )
        # Spark will not split a skewed join whose partitioning an aggregation reuses. Re-project the keys to hide it.
        hot_df = hot_df.select(
            expand_struct_once(struct(*self.keys)),
            *(name for name in rows.columns if name not in self.keys),
        )
        regular_result = transform(
            regular_df.repartition(*self.keys), self._scan_whole_keys
        )
        return regular_result.unionByName(transform(hot_df, self._scan_stored))

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add a `_slice` index by binary search over each hot key's slice boundaries. Other keys get slice 0."""
        rows = rows.join(broadcast(self._cuts), self._same_key(), "left").withColumn(
            "_slice", lit(0)
        )
        for bit in reversed(range(self._most_cuts.bit_length())):
            step = 1 << bit
            boundary_reached = get("_cuts", col("_slice") + (step - 1)) <= struct(
                *self.order
            )
            rows = rows.withColumn(
                "_slice", col("_slice") + when(boundary_reached, step).otherwise(0)
            )
        return rows.drop("_key", "_cuts")

    def _dealt(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            rows.repartition(self.tasks, *self.keys, *extra_keys)
            if self.tasks
            else rows
        )

    def _same_key(self) -> list[Column]:
        return [col(key).eqNullSafe(col("_key")[key]) for key in self.keys]

    def _scan_whole_keys(
        self, rows: DataFrame, ties: Sequence[str] = (), **columns: RunningColumn
    ) -> DataFrame:
        order_by = [*self.order, *ties]
        no_carry = lit(None)
        return rows.withColumns(
            {
                name: spec.result(spec.within(self.keys, order_by), no_carry)
                for name, spec in columns.items()
            }
        )

    def _scan_stored(
        self, rows: DataFrame, ties: Sequence[str] = (), **columns: RunningColumn
    ) -> DataFrame:
        """Materialise `rows` before scanning, because the scan reads them twice."""
        return self.scan(materialise(rows), ties, **columns)

    def _carries(
        self,
        sliced: DataFrame,
        order_by: Sequence[str],
        columns: dict[str, RunningColumn],
    ) -> DataFrame:
        """Return one row per slice, including empty slices, with the values carried in from other slices."""
        has_value = greatest(
            lit(False), *(spec.value.isNotNull() for spec in columns.values())
        )
        summaries = (
            sliced.filter(col("_hot_key").isNotNull() & has_value)
            .groupBy(*_SLICE_COLUMNS)
            .agg(
                *(spec.summary(order_by).alias(name) for name, spec in columns.items())
            )
        )
        slices = self._cuts.select(
            "_hot_key", explode(sequence(lit(0), size("_cuts"))).alias("_slice")
        )
        carry = struct(
            *(spec.carry(col(name)).alias(name) for name, spec in columns.items())
        )
        return slices.join(broadcast(summaries), _SLICE_COLUMNS, "left").select(
            *_SLICE_COLUMNS, carry.alias("_carry")
        )


def _find_slice_boundaries(
    rows: DataFrame,
    row_count: int,
    keys: list[str],
    order_by: list[str],
    num_tasks: int | None,
) -> tuple[DataFrame | None, int]:
    """Return each hot key's sorted slice boundaries and the maximum boundary count, or (None, 0) if no key is hot."""
    spark = rows.sparkSession
    hot_key_threshold = _get_hot_key_threshold(spark, row_count, num_tasks)
    if row_count <= hot_key_threshold:
        return None, 0
    rows_per_slice = hot_key_threshold / _SLICES_PER_PARTITION
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    stride = max(1, round(rows_per_slice * fraction))
    boundaries = (
        rows.select(*keys, *order_by)
        .sample(fraction, seed=0)
        .select(struct(*keys).alias("_key"), struct(*order_by).alias("cut"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("_key").orderBy("cut"))
        )
        .filter(col("place") % stride == 0)
        .groupBy("_key")
        .agg(sort_array(collect_set("cut")).alias("_cuts"), count("*").alias("picked"))
        .filter(col("picked") * stride > hot_key_threshold * fraction)
        .select("_key", "_cuts", monotonically_increasing_id().alias("_hot_key"))
    )
    # Collect to the driver so that every downstream use and task retry sees the same boundaries.
    arrow_table = boundaries.toArrow()
    if arrow_table.num_rows == 0:
        return None, 0
    return spark.createDataFrame(arrow_table, boundaries.schema), max(
        len(points) for points in arrow_table["_cuts"]
    )


def _get_hot_key_threshold(
    spark: SparkSession, row_count: int, num_tasks: int | None = None
) -> float:
    """Return the row count above which a key is hot. Slicing adds overhead, so only likely stragglers qualify."""
    min_threshold = int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))
    if num_tasks:
        return max(min_threshold, row_count / min(num_tasks, _MAX_PARTITIONS))
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = min(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        _MAX_PARTITIONS,
    )
    # Cap the per-core estimate, because a cluster that is still starting up reports too few cores.
    rows_per_core = min(
        row_count / spark.sparkContext.defaultParallelism, 20 * min_threshold
    )
    return max(min_threshold, row_count / num_partitions, rows_per_core)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
