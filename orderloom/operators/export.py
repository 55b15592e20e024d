"""Orders joined to their sellers and lines, at line grain (the export) and at order grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import line_margin, total
from orderloom.functions.columns import alias_columns
from orderloom.model import OrderTables, Period
from orderloom.operators.versions import in_period, get_winning_orders
from orderloom.scaling.skew import broadcast_if_small, fits_one_task, join_children

# Output columns and sort order of the export.
EXPORT_COLUMNS = (
    "order_id",
    "date",
    "channel",
    "seller",
    "external_id",
    "sku",
    "qty",
    "revenue",
    "cost",
    "margin",
    "status",
)
EXPORT_SORT_COLUMNS = ("date", "order_id", "sku")


def with_seller(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add the seller name as `seller`, which is null if `seller_id` is null or unmatched."""
    seller_names = sellers.select(
        F.col("id").alias("seller_id"), F.col("name").alias("seller")
    )
    return orders.join(broadcast_if_small(seller_names), "seller_id", "left")


def latest_orders_with_seller(
    tables: OrderTables, period: Period | None = None
) -> DataFrame:
    """Return the deduplicated orders with their seller names."""
    return with_seller(get_winning_orders(tables.versions, period), tables.sellers)


def prune_items_to_period(
    versions: DataFrame, items: DataFrame, period: Period | None
) -> DataFrame:
    """Drop items below the period's minimum order ID so large scans can skip older files."""
    if period is None or fits_one_task(items):
        return items
    (min_order_id,) = versions.where(in_period(period)).agg(F.min("id")).first()
    return items.where(F.col("order_id") >= min_order_id)


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join `orders` to their lines and add `margin`. Orders without lines are dropped."""
    return join_children(orders, items, "order_id", "inner").withColumn(
        "margin", line_margin()
    )


def latest_order_lines(
    versions: DataFrame, items: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return `order_lines` for the deduplicated orders, optionally limited to `period`."""
    return order_lines(
        get_winning_orders(versions, period),
        prune_items_to_period(versions, items, period),
    )


def left_join_order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Like `order_lines`, but keep each order without lines as one row with null line columns."""
    return join_children(orders, items, "order_id", "left").withColumn(
        "margin", line_margin()
    )


def order_export(tables: OrderTables, period: Period) -> DataFrame:
    """Build the period's unsorted export. Seller names are joined last to avoid shuffling them."""
    items = prune_items_to_period(tables.versions, tables.items, period)
    lines = left_join_order_lines(get_winning_orders(tables.versions, period), items)
    return with_seller(lines, tables.sellers).select(*EXPORT_COLUMNS)


def export_range_keys() -> list[Column | str]:
    """Return `EXPORT_SORT_COLUMNS` plus the input partition ID, to reduce skew from tied keys."""
    return [*EXPORT_SORT_COLUMNS, F.spark_partition_id()]


def sort_export(export: DataFrame) -> DataFrame:
    return export.orderBy(export_range_keys())


def range_partition_export(export: DataFrame) -> DataFrame:
    """Range-partition as in `sort_export`, so sorting within partitions gives a global sort.

    The margin is recomputed afterwards, which is cheaper than shuffling it.
    """
    partitioned = export.drop("margin").repartitionByRange(*export_range_keys())
    return partitioned.withColumn("margin", line_margin()).select(export.columns)


def _line_aggregates() -> dict[str, Column]:
    return {
        "items_count": F.count("sku"),
        "qty_sum": total("qty"),
        "revenue_sum": total("revenue"),
        "cost_sum": total("cost"),
        "margin_sum": total("revenue") - total("cost"),
    }


def item_totals(items: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute line counts, sums and any `extra_aggs` per `order_id`.

    Spark prunes aggregates that are not used downstream.
    """
    base_aggs = _line_aggregates() | {"items_count": F.count("*")}
    return items.groupBy("order_id").agg(*alias_columns(base_aggs | extra_aggs))


def with_totals(orders: DataFrame, items: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Join `item_totals` to `orders`, defaulting to 0 for orders without lines.

    Lines are pre-aggregated, so an order of any size shuffles only one row per task,
    and orders can be counted downstream without `distinct`.
    """
    totals = item_totals(items, **extra_aggs)
    zero_filled = {
        name: F.coalesce(name, F.lit(0))
        for name in totals.columns
        if name != "order_id"
    }
    return orders.join(totals, "order_id", "left").withColumns(zero_filled)


def latest_order_totals(
    versions: DataFrame,
    items: DataFrame,
    period: Period | None = None,
    **extra_aggs: Column
) -> DataFrame:
    """Return the deduplicated orders with their totals, optionally limited to `period`."""
    orders = get_winning_orders(versions, period)
    return with_totals(
        orders, prune_items_to_period(versions, items, period), **extra_aggs
    )


def order_totals_with_seller(
    tables: OrderTables, period: Period | None = None, **extra_aggs: Column
) -> DataFrame:
    """Return the deduplicated orders with their totals and seller names."""
    totals = latest_order_totals(tables.versions, tables.items, period, **extra_aggs)
    return with_seller(totals, tables.sellers)


def order_totals_from_export(export: DataFrame) -> DataFrame:
    """Aggregate an existing export to order grain, giving the same totals as `with_totals`."""
    group_columns = ["order_id", "date", "channel", "seller", "external_id", "status"]
    return export.groupBy(group_columns).agg(*alias_columns(_line_aggregates()))
