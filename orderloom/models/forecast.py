"""Forecast daily order counts per channel as a linear trend times a weekday factor.

Both are fitted on the full daily history by recency-weighted least squares.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.functions.amounts import ratio

MIN_WEEKS_FOR_TREND = 4
# Cap daily counts at the weekday's rolling median plus SPIKE_DEVIATIONS Poisson standard deviations,
# so a single promotion does not inflate the forecast. The median spans SPIKE_WEEKS on either side.
SPIKE_DEVIATIONS, SPIKE_WEEKS = 4, 4


def forecast_volume(
    orders: DataFrame, start: date, days: int = 14, half_life_weeks: float = 8
) -> DataFrame:
    """Return forecast and actual orders for `days` from `start`, fitting only on earlier days."""
    by_channel = Window.partitionBy("channel")
    by_weekday = Window.partitionBy("channel", F.pmod("day", 7))
    week = F.floor(F.col("day") / 7)
    capped_orders = F.col("calm")
    factor = F.col("factor")
    recency_weight = F.when(F.col("day") < 0, F.pow(2, week / half_life_weeks))

    def weighted_mean(value: Column, weight: Column, window: WindowSpec) -> Column:
        return ratio(F.sum(value * weight).over(window), F.sum(weight).over(window))

    # Counts normalized by their weekday mean average 1. A larger mean gives a lower variance, so
    # those days get more weight.
    trend_weight = recency_weight * factor
    offset = F.col("offset")
    slope = ratio(
        weighted_mean(offset * ratio(capped_orders, factor), trend_weight, by_channel),
        weighted_mean(offset * offset, trend_weight, by_channel),
    )
    has_trend = F.count(capped_orders).over(by_channel) >= 7 * MIN_WEEKS_FOR_TREND
    forecast = factor * (1 + F.coalesce(F.when(has_trend, slope * offset), F.lit(0.0)))
    return (
        _cap_outliers(_build_daily_series(orders, start, days), by_weekday)
        .withColumn("factor", weighted_mean(capped_orders, recency_weight, by_weekday))
        .withColumn("offset", week - weighted_mean(week, trend_weight, by_channel))
        .withColumn("forecast_orders", F.round(F.greatest(forecast, F.lit(0.0)), 3))
        .where(F.col("day") >= 0)
        .select(
            "channel",
            F.date_add(F.lit(start), "day").alias("order_day"),
            F.col("orders").alias("actual_orders"),
            "forecast_orders",
        )
    )


def _cap_outliers(series: DataFrame, by_weekday: WindowSpec) -> DataFrame:
    """Add `calm`: the outlier-capped order count for historical days, or null for forecast days."""
    past_orders = F.when(F.col("day") < 0, F.col("orders"))
    window_values = F.col("nearby")
    rolling_window = by_weekday.orderBy("day").rowsBetween(-SPIKE_WEEKS, SPIKE_WEEKS)
    median = F.get(window_values, F.shiftright(F.size(window_values), 1))
    cap = median + SPIKE_DEVIATIONS * F.sqrt(median + 1)
    windowed = series.withColumn(
        "nearby", F.sort_array(F.collect_list(past_orders).over(rolling_window))
    )
    return windowed.withColumn(
        "calm", F.when(past_orders > cap, cap).otherwise(past_orders)
    )


def _build_daily_series(orders: DataFrame, start: date, days: int) -> DataFrame:
    """Count orders per channel and `day`, the offset in days from `start`.

    The series covers at least one week of history plus the forecast horizon. Only channels with an
    order before `start` are included. Days without orders are filled with 0.
    """
    day = F.datediff(F.to_date("date"), F.lit(start))
    daily = (
        orders.groupBy("channel", day.alias("day")).count().where(F.col("day") < days)
    )
    return (
        daily.groupBy("channel")
        .agg(
            F.min("day").alias("first_day"),
            F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias(
                "counts"
            ),
        )
        .where("first_day < 0")
        .withColumn(
            "day",
            F.explode(F.sequence(F.least("first_day", F.lit(-7)), F.lit(days - 1))),
        )
        .select("channel", "day", F.expr("coalesce(counts[day], 0) AS orders"))
    )
