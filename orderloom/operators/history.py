"""Order version history: state changes over time and differences hidden by deduplication."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import ratio
from orderloom.functions.times import SECONDS_PER_HOUR, instant, seconds_between
from orderloom.model import Period
from orderloom.operators.export import order_lines, with_totals
from orderloom.operators.versions import (
    precedence_time,
    in_period,
    precedence_sort_keys,
)
from orderloom.scaling.windows import (
    OrderedGroups,
    first_row,
    group_sum,
    next_row,
    with_window_measures,
    previous_row,
    row_number,
    get_top_n_per_group,
)

_KEY_COLUMNS = ["external_id"]
_VERSION_SORT_COLUMNS = ["updated_at", "id"]
_STATE_COLUMNS = ["status", "channel", "seller_id"]


def order_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per key, tracking changes in status, channel and seller."""
    states = (
        OrderedGroups.of(versions, _KEY_COLUMNS, _VERSION_SORT_COLUMNS)
        .add(
            before=previous_row(*_STATE_COLUMNS),
            place=row_number(),
            versions=group_sum(F.lit(1)),
        )
        .where(~F.col("before").eqNullSafe(F.struct(*_STATE_COLUMNS)))
        .add(state_no=row_number(), after=next_row("updated_at", "place"))
        .rows
    )
    end_position = F.coalesce("after.place", F.col("versions") + 1)
    return states.select(
        "external_id",
        "state_no",
        *_STATE_COLUMNS,
        F.col("id").alias("first_id"),
        (end_position - F.col("place")).alias("version_count"),
        F.col("updated_at").alias("valid_from"),
        F.col("after.updated_at").alias("valid_to"),
    )


def states_as_of(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the `order_history` rows valid at each timestamp, with that timestamp in `as_of`."""
    as_of = F.col("as_of")
    is_valid = (F.col("valid_from") <= as_of) & (
        F.isnull("valid_to") | (as_of < F.col("valid_to"))
    )
    return history.withColumn(
        "as_of", F.explode(F.array(*map(instant, timestamps)))
    ).where(is_valid)


def status_transitions(versions: DataFrame) -> DataFrame:
    """Compute the frequency and mean duration of status transitions between consecutive versions."""
    lagged = with_window_measures(
        versions,
        _KEY_COLUMNS,
        _VERSION_SORT_COLUMNS,
        before=previous_row("status", "updated_at"),
    )
    gap_seconds = seconds_between(F.col("before.updated_at"), F.col("updated_at"))
    outgoing_count = F.sum("transition_count").over(Window.partitionBy("from_status"))
    return (
        lagged.where(F.col("before").isNotNull())
        .groupBy(
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("external_id").alias("key_count"),
            ratio(F.sum(gap_seconds), F.count("*") * SECONDS_PER_HOUR).alias(
                "mean_hours"
            ),
        )
        .withColumn("from_share", ratio("transition_count", outgoing_count))
    )


def version_conflicts(versions: DataFrame) -> DataFrame:
    """Find keys with conflicting versions.

    Versions conflict if they differ in date, channel or seller, tie with the winning version on
    precedence, or were updated after it and have a different status.
    """
    precedence = F.struct(
        F.isnull("delivered_at").alias("open"), precedence_time().alias("time")
    )
    with_winner = with_window_measures(
        versions.withColumn("standing", precedence),
        _KEY_COLUMNS,
        precedence_sort_keys(),
        winner=first_row("id", "standing", "status", "updated_at"),
        versions=group_sum(F.lit(1)),
    )
    has_newer_status = (F.col("updated_at") > F.col("winner.updated_at")) & (
        F.col("status") != F.col("winner.status")
    )
    counts = (
        with_winner.where("versions > 1")
        .groupBy("external_id", F.col("winner.id").alias("winner_id"))
        .agg(
            F.count("*").alias("version_count"),
            F.count_distinct("date").alias("date_count"),
            F.count_distinct("channel").alias("channel_count"),
            # Wrap in a struct so that a null seller counts as a distinct value.
            F.count_distinct(F.struct("seller_id")).alias("seller_count"),
            (F.count_if(F.col("standing") == F.col("winner.standing")) - 1).alias(
                "tied_count"
            ),
            F.count_if(has_newer_status).alias("newer_count"),
        )
    )
    has_mismatch = F.greatest("date_count", "channel_count", "seller_count") > 1
    return counts.where(has_mismatch | (F.greatest("tied_count", "newer_count") > 0))


def diff_order_items(versions: DataFrame, items: DataFrame) -> DataFrame:
    """Diff the lines of each key's winning version against its second-ranked version, by SKU."""
    top_two = get_top_n_per_group(
        versions, _KEY_COLUMNS, precedence_sort_keys(), count=2, rank="place"
    )
    with_counts = top_two.withColumn(
        "rivals", F.count("*").over(Window.partitionBy(_KEY_COLUMNS))
    )
    orders = with_counts.where("rivals = 2").select(
        F.col("id").alias("order_id"), *_KEY_COLUMNS, "place"
    )
    sku_totals = (
        order_lines(orders, items)
        .groupBy("external_id", "sku")
        .agg(
            *(
                F.sum(F.when(F.col("place") == rank, F.col(metric))).alias(
                    f"{prefix}_{metric}"
                )
                for metric in ("qty", "revenue")
                for prefix, rank in (("old", 2), ("new", 1))
            )
        )
    )
    outcome = (
        F.when(F.isnull("old_qty"), "added")
        .when(F.isnull("new_qty"), "removed")
        .when(F.expr("old_qty <> new_qty OR old_revenue <> new_revenue"), "changed")
    )
    changes = sku_totals.select(
        "external_id", "sku", outcome.alias("outcome"), *sku_totals.columns[2:]
    )
    return changes.where(F.col("outcome").isNotNull())


def get_export_rollover_changes(
    versions: DataFrame, items: DataFrame, old_period: Period, new_period: Period
) -> DataFrame:
    """Return keys whose winning version in `old_period` is dropped or replaced in `new_period`.

    This happens exactly when the old winning version is dated before the new cutoff, so a single
    aggregation finds both the top-ranked version overall and the top-ranked one still in range.
    """
    if new_period.cutoff < old_period.cutoff:
        raise ValueError("the new period must not start before the old one")
    sort_key = F.struct(*precedence_sort_keys())
    changed_keys = (
        versions.where(in_period(old_period))
        .groupBy("external_id")
        .agg(
            F.min(sort_key)["id"].alias("old_order_id"),
            F.min(F.when(in_period(new_period), sort_key))["id"].alias("new_order_id"),
        )
        .where(~F.col("old_order_id").eqNullSafe(F.col("new_order_id")))
    )
    exploded = changed_keys.withColumn(
        "order_id", F.explode(F.array("old_order_id", "new_order_id"))
    )
    is_old = F.col("order_id") == F.col("old_order_id")
    outcome = F.when(F.isnull("new_order_id"), "dropped").otherwise("replaced")
    return (
        with_totals(exploded.where(F.col("order_id").isNotNull()), items)
        .groupBy(
            "external_id", outcome.alias("outcome"), "old_order_id", "new_order_id"
        )
        .agg(
            F.max(F.when(is_old, F.col("margin_sum"))).alias("old_margin"),
            F.max(F.when(~is_old, F.col("margin_sum"))).alias("new_margin"),
        )
    )
