"""Ordered window functions that split skewed groups across tasks.

A standard window sorts each group in a single task, and a placeholder key or a best-selling product
can account for a third of a table. `OrderedGroups` produces the same results in three steps:

1. Use a bounded sample to find hot groups and the range boundaries that split them into slices.
2. Evaluate the window per group and slice. Other groups are one slice, as in a standard window.
3. Aggregate each hot slice to one summary row, used to carry values across slice boundaries.

Rows are shuffled once. A row's slice depends only on its values, so the assignment is
deterministic across task retries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.functions.columns import prevent_inlining
from orderloom.scaling.skew import (
    SAMPLES_PER_GROUP,
    fits_one_task,
    get_hot_key_threshold,
    materialize_if_large,
)

# Approximate limit on the slice count; slice size grows with the input. This bounds the sample,
# the slice boundaries and the slice summaries, so the last two are safe to broadcast.
MAX_SLICES = 16_384
_UNSLICED = -1


@dataclass(frozen=True)
class Measure:
    """A window function decomposed into four parts so it can be computed per slice."""

    inside: Callable[[WindowSpec], Column]  # computes the partial result within a slice
    summary: Callable[[Column], Column]  # aggregates a slice, given the rows' sort key
    carry: Callable[
        [Column, WindowSpec], Column
    ]  # computes the carry from other slices' summaries
    combine: Callable[
        [Column, Column], Column
    ]  # merges the partial result with the carry


def _add(inside: Column, carried: Column) -> Column:
    return inside + F.coalesce(carried, F.lit(0))


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _sum_preceding_slices(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(_cumulative_frame(slices)) - summary


def row_number() -> Measure:
    """Return a measure for the 1-based row number within the group, as a 64-bit integer."""
    return Measure(
        inside=lambda window: F.row_number().over(window).cast("long"),
        summary=lambda _: F.count("*"),
        carry=_sum_preceding_slices,
        combine=_add,
    )


def running_sum(value: Column | str) -> Measure:
    """Return a measure for the cumulative sum through the current row. `value` must be non-null."""
    return Measure(
        inside=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        carry=_sum_preceding_slices,
        combine=_add,
    )


def group_sum(value: Column | str) -> Measure:
    """Return a measure for the sum over the whole group. `value` must be non-null."""
    return Measure(
        inside=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda summary, slices: F.sum(summary).over(_unbounded_frame(slices))
        - summary,
        combine=_add,
    )


def previous_row(*columns: str) -> Measure:
    """Return a measure for the previous row's `columns` as a struct; null on a group's first row."""
    row = F.struct(*columns)
    return Measure(
        inside=lambda window: F.lag(row).over(window),
        summary=lambda sort_key: F.max_by(row, sort_key),
        carry=lambda summary, slices: F.lag(summary).over(slices),
        combine=F.coalesce,
    )


def next_row(*columns: str) -> Measure:
    """Return a measure for the next row's `columns` as a struct; null on a group's last row."""
    row = F.struct(*columns)
    return Measure(
        inside=lambda window: F.lead(row).over(window),
        summary=lambda sort_key: F.min_by(row, sort_key),
        carry=lambda summary, slices: F.lead(summary).over(slices),
        combine=F.coalesce,
    )


def first_row(*columns: str) -> Measure:
    """Return a measure for a struct of `columns` from the group's first row."""
    row = F.struct(*columns)
    return Measure(
        inside=lambda window: F.first(row).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.min_by(row, sort_key),
        carry=lambda summary, slices: F.first(summary).over(_cumulative_frame(slices)),
        combine=lambda inside, carried: F.coalesce(carried, inside),
    )


def last_non_null(value: Column) -> Measure:
    """Return a measure that forward-fills the last non-null `value` within the group."""
    return Measure(
        inside=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, slices: F.last(summary, ignorenulls=True).over(
            slices.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows partitioned into ordered groups. Chained `add` and `where` calls share one shuffle."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Group `df` by `keys`, sorting each group ascending by `order`, which must have no ties.

        With no keys, all rows form one group. A large input is read several times, so materialize
        it first unless it is a plain scan.
        """
        groups = cls(df, keys, order)
        boundaries = _compute_slice_boundaries(df, groups._group, groups._position)
        if boundaries is None:
            return groups
        return replace(
            groups, _rows=_with_slice(df, groups._group, groups._position, *boundaries)
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, _rows=self._rows.where(condition))

    def add(self, **measures: Measure) -> "OrderedGroups":
        """Add one column for each of `measures`."""
        is_sliced = "_slice" in self._rows.columns
        window = Window.partitionBy(*self._keys, *(["_slice"] if is_sliced else []))
        window = window.orderBy(*self._order)
        df = self._rows.withColumns(
            {name: measure.inside(window) for name, measure in measures.items()}
        )
        if is_sliced:
            carries = F.broadcast(self._carries(measures))
            same_slice = (self._group == F.col("_group")) & (
                F.col("_slice") == F.col("_for_slice")
            )
            combined_cols = {
                name: measure.combine(F.col(name), F.col("_carried")[name])
                for name, measure in measures.items()
            }
            df = (
                df.join(carries, same_slice, "left")
                .withColumns(combined_cols)
                .select(df.columns)
            )
        return replace(self, _rows=df)

    @property
    def _group(self) -> Column:
        return F.struct(*self._keys) if self._keys else F.struct(F.lit(0).alias("all"))

    @property
    def _position(self) -> Column:
        return F.struct(*self._order)

    def _carries(self, measures: Mapping[str, Measure]) -> DataFrame:
        slice_window = Window.partitionBy("_group").orderBy("_for_slice")
        carry_cols = [
            measure.carry(F.col(name), slice_window).alias(name)
            for name, measure in measures.items()
        ]
        return (
            self._rows.where(F.col("_slice") != _UNSLICED)
            .groupBy(self._group.alias("_group"), F.col("_slice").alias("_for_slice"))
            .agg(
                *(
                    measure.summary(self._position).alias(name)
                    for name, measure in measures.items()
                )
            )
            .select("_group", "_for_slice", F.struct(*carry_cols).alias("_carried"))
        )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: Measure,
) -> DataFrame:
    """Add `measures` to `df` as columns. Shorthand for a single `OrderedGroups.add` call."""
    return OrderedGroups.of(df, keys, order).add(**measures).rows


def _compute_slice_boundaries(
    df: DataFrame, group_key: Column, sort_key: Column
) -> tuple[DataFrame, int] | None:
    """Return sorted boundaries per hot group and their max count, or None if no group is hot."""
    if fits_one_task(df):
        return None
    row_count = df.count()
    rows_per_slice = max(get_hot_key_threshold(df), row_count // MAX_SLICES)
    if row_count < 2 * rows_per_slice:
        return None
    sorted_samples = F.sort_array(F.collect_list(sort_key))
    boundaries = F.filter(
        sorted_samples, lambda _, index: (index + 1) % SAMPLES_PER_GROUP == 0
    )
    hot_groups = (
        df.sample(min(1.0, SAMPLES_PER_GROUP / rows_per_slice), seed=0)
        .groupBy(group_key.alias("_group"))
        .agg(boundaries.alias("_cuts"))
        .withColumn("_count", F.size("_cuts"))
        .where("_count >= 2")
    )
    # Collect the boundaries to keep them stable: a retried task might draw a different sample.
    collected = hot_groups.toArrow()
    if collected.num_rows == 0:
        return None
    max_boundaries = max(collected["_count"].to_pylist())
    return (
        df.sparkSession.createDataFrame(collected, hot_groups.schema).drop("_count"),
        max_boundaries,
    )


def _with_slice(
    df: DataFrame,
    group_key: Column,
    sort_key: Column,
    boundaries: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Add `_slice`, the number of the group's boundaries at or before the row, by binary search."""
    sliced = df.join(
        F.broadcast(boundaries), group_key == F.col("_group"), "left"
    ).withColumns(
        {
            "_position": sort_key,
            "_slice": F.when(F.isnull("_cuts"), _UNSLICED).otherwise(0),
        }
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = F.col("_slice") + (1 << bit)
        reaches_boundary = F.get("_cuts", candidate_slice - 1) <= F.col("_position")
        updated_slice = F.when(reaches_boundary, candidate_slice).otherwise(
            F.col("_slice")
        )
        sliced = sliced.withColumn("_slice", prevent_inlining(updated_slice))
    return sliced.select(*df.columns, "_slice")


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    count: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first `count` rows per group, with a 1-based row number in column `rank` if given.

    Hot groups need no slicing here: Spark keeps only `count` rows per group in each input
    partition before the shuffle (`WindowGroupLimit`, for counts below 1,000).
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn("_place", row_num).where(F.col("_place") <= count)
    return (
        top_rows.withColumnRenamed("_place", rank) if rank else top_rows.drop("_place")
    )


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute the rank range of each distinct value within its group, for exact quantiles.

    A value occurs `copies` times, at ranks `first_rank` to `last_rank` out of `group_size`.
    """
    value_counts = materialize_if_large(
        df.groupBy(*keys, *value_cols).agg(F.count("*").alias("copies"))
    )
    ranked = with_window_measures(
        value_counts,
        keys,
        value_cols,
        last_rank=running_sum("copies"),
        group_size=group_sum("copies"),
    )
    return ranked.withColumn("first_rank", F.col("last_rank") - F.col("copies") + 1)


def fill_missing_days(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Fill date gaps between each key's first and last day, with 0 in all other columns."""
    next_date = F.lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
    date_ranges = df.withColumn(
        "_until", F.coalesce(F.date_sub(next_date, 1), F.col(date_col))
    )
    return date_ranges.withColumn(
        "_day", F.explode(F.sequence(date_col, "_until"))
    ).select(
        key,
        F.col("_day").alias(date_col),
        *(
            F.when(F.col("_day") == F.col(date_col), F.col(name))
            .otherwise(0)
            .alias(name)
            for name in df.columns
            if name not in (key, date_col)
        ),
    )
