"""Order fulfilment metrics: lead times, ageing and backlog. Inputs have one row per order."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import ratio
from orderloom.functions.times import (
    SECONDS_PER_HOUR,
    hours_interval,
    instant,
    seconds_between,
)
from orderloom.model import OPEN_STATUSES
from orderloom.scaling.windows import fill_missing_days, compute_value_ranks


def delivery_lead_times(orders: DataFrame) -> DataFrame:
    """Compute exact mean, median, p90 and maximum hours to delivery per channel and seller."""
    is_valid_delivery = (F.col("delivered_at") >= F.col("date")) & F.col(
        "seller"
    ).isNotNull()
    lead_seconds = seconds_between(F.col("date"), F.col("delivered_at"))
    deliveries = orders.where(is_valid_delivery).withColumn("lead", lead_seconds)

    def percentile_hours(percentile: int) -> Column:
        reaches_percentile = (
            F.col("last_rank") * 100 >= F.col("group_size") * percentile
        )
        return (
            F.min(F.when(reaches_percentile, F.col("lead"))).cast("double")
            / SECONDS_PER_HOUR
        )

    delivery_count = F.sum("copies")
    mean_hours = ratio(
        F.sum(F.col("lead") * F.col("copies")), delivery_count * SECONDS_PER_HOUR
    )
    return (
        compute_value_ranks(deliveries, ["channel", "seller"], ["lead"])
        .groupBy("channel", "seller")
        .agg(
            delivery_count.alias("delivery_count"),
            mean_hours.alias("mean_hours"),
            percentile_hours(50).alias("p50_hours"),
            percentile_hours(90).alias("p90_hours"),
            percentile_hours(100).alias("max_hours"),
        )
    )


def open_order_aging(order_totals: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate open orders and revenue by seller ID, status and time since the last update."""
    age = instant(as_of) - F.col("updated_at")
    age_band = (
        F.when(age < hours_interval(7 * 24), "under_7d")
        .when(age < hours_interval(30 * 24), "under_30d")
        .otherwise("older")
    )
    return (
        order_totals.where(
            F.isnull("delivered_at") & F.col("status").isin(*OPEN_STATUSES)
        )
        .groupBy("seller_id", "status", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("orders_count"),
            F.sum("revenue_sum").alias("revenue_sum"),
            F.min("updated_at").alias("oldest_update"),
        )
    )


def daily_backlog(orders: DataFrame) -> DataFrame:
    """Count orders opened, closed and still open per channel and day, including inactive days.

    An order closes when it is delivered or cancelled, but never before it was placed.
    """
    cancelled_at = F.when(F.col("status") == "cancelled", F.col("updated_at"))
    ended_at = F.coalesce("delivered_at", cancelled_at)
    closed_at = F.when(ended_at < F.col("date"), F.col("date")).otherwise(ended_at)
    daily_counts = (
        orders.select(
            "channel", F.col("date").alias("opened"), closed_at.alias("closed")
        )
        .unpivot("channel", ["opened", "closed"], "event", "time")
        .where(F.col("time").isNotNull())
        .groupBy("channel", F.to_date("time").alias("backlog_day"))
        .agg(
            *(
                F.count_if(F.col("event") == name).alias(name)
                for name in ("opened", "closed")
            )
        )
    )
    cumulative_window = Window.partitionBy("channel").orderBy("backlog_day")
    open_count = F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
    return fill_missing_days(daily_counts, "channel", "backlog_day").withColumn(
        "open_at_end", open_count
    )
