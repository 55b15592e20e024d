"""Backfill historical exports with point-in-time correctness."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import total
from orderloom.functions.columns import matching_labels
from orderloom.functions.times import instant
from orderloom.model import OrderTables, Period
from orderloom.operators.export import (
    EXPORT_COLUMNS,
    EXPORT_SORT_COLUMNS,
    export_range_keys,
    left_join_order_lines,
    with_seller,
)
from orderloom.operators.versions import (
    in_period,
    precedence_sort_keys,
    order_grouping_keys,
)
from orderloom.scaling.windows import get_top_n_per_group
from orderloom.sources.store import Snapshot, TableStore


def get_export_table_name(period: Period) -> str:
    """Return the export table name for `period`, e.g. `export_20250201T000000_90d`."""
    return f"export_{period.as_of:%Y%m%dT%H%M%S}_{period.days}d"


def backfill_exports(
    store: TableStore,
    tables: OrderTables,
    periods: Sequence[Period],
    overwrite: bool = False,
    batch_size: int = 3,
) -> list[Period]:
    """Publish missing exports for `periods` (all if `overwrite`) and return the periods written.

    Each export gets its own table. Order lines are read and shuffled once per batch of exports.
    Batches are committed separately, so an interruption loses at most one batch.
    """
    pending = [
        period
        for period in dict.fromkeys(periods)
        if overwrite or get_export_table_name(period) not in store
    ]
    for batch in batched(pending, batch_size):
        exports_df = _build_historical_exports(tables, batch)
        with store.commit() as commit:
            columns_by_table = {
                get_export_table_name(period): EXPORT_COLUMNS for period in batch
            }
            for name in columns_by_table:
                commit.drop(name)
            commit.route(exports_df, F.col("table"), columns_by_table)
    return pending


def _build_historical_exports(
    tables: OrderTables, periods: Sequence[Period]
) -> DataFrame:
    """Build sorted exports, tagged by `table`, using only updates before each period's as-of time.

    Periods overlap, so the same version is often selected for several of them. Its lines are
    joined and shuffled once, then exploded into one copy per export.
    """
    filters = {
        get_export_table_name(period): in_period(period)
        & (F.col("updated_at") < instant(period.as_of))
        for period in periods
    }
    candidates = tables.versions.where(reduce(or_, filters.values()))
    candidates = candidates.withColumn("table", F.explode(matching_labels(filters)))
    deduped = get_top_n_per_group(
        candidates, [*order_grouping_keys(), "table"], precedence_sort_keys()
    )
    order_cols = [
        F.col("id").alias("order_id"),
        "external_id",
        "date",
        "channel",
        "seller_id",
        "status",
    ]
    # Repartition by id so that the aggregation and the join share a single shuffle.
    orders = (
        deduped.repartition("id")
        .groupBy(order_cols)
        .agg(F.collect_list("table").alias("tables"))
    )
    return (
        with_seller(left_join_order_lines(orders, tables.items), tables.sellers)
        .repartitionByRange(*export_range_keys())
        .select(F.explode("tables").alias("table"), *EXPORT_COLUMNS)
        .sortWithinPartitions("table", *EXPORT_SORT_COLUMNS)
    )


def backfill_totals(snapshot: Snapshot, periods: Sequence[Period]) -> DataFrame:
    """Aggregate order counts, row counts and amounts of stored exports by `as_of` and channel."""
    exports = [
        snapshot.read(get_export_table_name(period)).withColumn(
            "as_of", instant(period.as_of)
        )
        for period in periods
    ]
    return (
        reduce(DataFrame.unionByName, exports)
        .groupBy("as_of", "channel")
        .agg(
            F.count_distinct("order_id").alias("orders_count"),
            F.count("*").alias("export_rows"),
            F.count_if(F.isnull("seller")).alias("unknown_seller_rows"),
            total("revenue").alias("revenue_sum"),
            total("margin").alias("margin_sum"),
        )
    )
