"""Product analytics. `lines` is the output of `order_lines` for deduplicated orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import ratio, total
from orderloom.functions.times import in_time_range
from orderloom.model import CATEGORIES, Period
from orderloom.operators.versions import in_period
from orderloom.scaling.skew import prepare_lookup, join_lookup, materialize_if_large
from orderloom.scaling.windows import (
    group_sum,
    with_window_measures,
    row_number,
    running_sum,
    get_top_n_per_group,
    compute_value_ranks,
)

# A SKU is in class A or B if higher-ranked SKUs account for less than this percentage of revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def get_sku_category(sku: Column) -> Column:
    """Return the SKU prefix before the first hyphen if it is a known category, else `other`."""
    prefix = F.substring_index(sku, "-", 1)
    return F.when(prefix.isin(*CATEGORIES) & (prefix != sku), prefix).otherwise("other")


def compute_category_margin(lines: DataFrame) -> DataFrame:
    """Compute orders, units, revenue, margin and monthly revenue share per month and category."""
    month = F.trunc(F.to_date("date"), "month").alias("order_month")
    month_revenue = F.sum("revenue_sum").over(Window.partitionBy("order_month"))
    return (
        lines.groupBy(month, get_sku_category(F.col("sku")).alias("category"))
        .agg(
            F.count_distinct("order_id").alias("orders_count"),
            F.sum("qty").alias("qty_sum"),
            F.sum("revenue").alias("revenue_sum"),
            (F.sum("revenue") - F.sum("cost")).alias("margin_sum"),
        )
        .withColumn("margin_rate", ratio("margin_sum", "revenue_sum"))
        .withColumn("revenue_share", ratio("revenue_sum", month_revenue))
    )


def top_skus_per_seller(lines: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` SKUs by total margin for each channel and known seller."""
    sku_totals = (
        lines.where(F.col("seller").isNotNull())
        .groupBy("channel", "seller", "sku")
        .agg(
            F.sum("margin").alias("margin_sum"),
            F.sum("qty").alias("qty_sum"),
            F.count_distinct("order_id").alias("orders_count"),
        )
    )
    top_skus = get_top_n_per_group(
        sku_totals,
        ["channel", "seller"],
        [F.desc("margin_sum"), "sku"],
        top_n,
        "sku_rank",
    )
    return top_skus.select("channel", "seller", "sku_rank", *sku_totals.columns[2:])


def assign_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank SKUs by revenue and assign ABC classes. SKUs with non-positive revenue are class C."""
    revenue = F.col("revenue_sum")
    positive_revenue = F.greatest(revenue, F.lit(0))
    ranked = with_window_measures(
        materialize_if_large(
            lines.groupBy("sku").agg(F.sum("revenue").alias("revenue_sum"))
        ),
        keys=[],
        order=[-revenue, "sku"],
        sku_rank=row_number(),
        through=running_sum(positive_revenue),
        overall=group_sum(positive_revenue),
    )
    preceding_revenue = F.col("through") - revenue
    abc_class = (
        F.when(revenue <= 0, "C")
        .when(preceding_revenue * 100 < F.col("overall") * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < F.col("overall") * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "sku",
        "revenue_sum",
        "sku_rank",
        F.when(revenue > 0, ratio("through", "overall")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_margin_bridge(lines: DataFrame, period: Period) -> DataFrame:
    """Decompose each SKU's period-over-period margin change into volume, price and cost effects."""
    is_current = in_period(period)
    in_either_period = in_time_range(
        F.col("date"), period.previous.cutoff, period.as_of
    )
    sku_totals = (
        lines.where((F.col("qty") > 0) & in_either_period)
        .groupBy("sku")
        .agg(
            *(
                total(metric, condition).alias(f"{metric}_{suffix}")
                for suffix, condition in (("then", ~is_current), ("now", is_current))
                for metric in ("qty", "revenue", "cost")
            )
        )
    )
    qty_prev, revenue_prev, cost_prev, qty_curr, revenue_curr, cost_curr = map(
        F.col, sku_totals.columns[1:]
    )
    margin_prev = revenue_prev - cost_prev
    margin_curr = revenue_curr - cost_curr

    def compute_effect(numerator: Column, fallback: Column) -> Column:
        """Return `numerator / qty_prev`, or `fallback` if the SKU sold in only one period.

        Dividing last keeps the difference of two large, nearly equal products exact.
        """
        in_both_periods = (qty_prev > 0) & (qty_curr > 0)
        return F.when(in_both_periods, ratio(numerator, qty_prev)).otherwise(fallback)

    return sku_totals.select(
        "sku",
        margin_prev.alias("margin_previous"),
        margin_curr.alias("margin_current"),
        compute_effect(
            (qty_curr - qty_prev) * margin_prev, margin_curr - margin_prev
        ).alias("volume_effect"),
        compute_effect(
            revenue_curr * qty_prev - revenue_prev * qty_curr, F.lit(0)
        ).alias("price_effect"),
        compute_effect(cost_prev * qty_curr - cost_curr * qty_prev, F.lit(0)).alias(
            "cost_effect"
        ),
    )


def price_outliers(lines: DataFrame, factor: int = 2, min_lines: int = 5) -> DataFrame:
    """Find lines whose unit price is outside [median / `factor`, median * `factor`] for their SKU.

    The median is exact and requires at least `min_lines` lines. Prices on a bound are not outliers.
    """
    sold_lines = lines.where(F.col("qty") > 0).select(
        "order_id", "sku", "qty", "revenue"
    )
    # Whole cents are exact as doubles, so equal prices give equal quotients regardless of quantity.
    unit_price = ratio(F.col("revenue") * 100, F.col("qty").cast("double") * 100)
    priced_lines = materialize_if_large(sold_lines).withColumn("unit_price", unit_price)

    group_size = F.col("group_size")
    is_median_row = (2 * F.col("first_rank") <= group_size + 2) & (
        2 * F.col("last_rank") >= group_size
    )
    price_columns = ["unit_price", "qty", "revenue"]
    medians = prepare_lookup(
        compute_value_ranks(priced_lines, ["sku"], price_columns)
        .where(is_median_row & (group_size >= min_lines))
        .groupBy("sku")
        .agg(
            F.min(F.struct(*price_columns)).alias("lower"),
            F.max(F.struct(*price_columns)).alias("upper"),
        )
        .withColumn(
            "median_price", (F.col("lower.unit_price") + F.col("upper.unit_price")) / 2
        )
    )
    is_outlier = (_compare_to_median(factor, 1) < 0) | (
        _compare_to_median(1, factor) > 0
    )
    with_median = join_lookup(priced_lines, medians, "sku")
    return with_median.where(is_outlier).select(*priced_lines.columns, "median_price")


def _compare_to_median(price_weight: int, median_weight: int) -> Column:
    """Return a value with the sign of `price_weight * unit_price - median_weight * median_price`.

    Uses doubles except near a tie, where the three fractions are cross-multiplied as decimals.
    """
    weighted_median = F.col("median_price") * median_weight
    approx_diff = F.col("unit_price") * price_weight - weighted_median

    def cross_multiply(weight: int, amount_col: str, *qty_cols: str) -> Column:
        result = F.col(amount_col) * weight
        for qty_col in qty_cols:
            result = F.try_multiply(result, F.col(qty_col))
        return result

    exact_diff = F.try_subtract(
        cross_multiply(2 * price_weight, "revenue", "lower.qty", "upper.qty"),
        F.try_add(
            cross_multiply(median_weight, "lower.revenue", "qty", "upper.qty"),
            cross_multiply(median_weight, "upper.revenue", "qty", "lower.qty"),
        ),
    )
    is_near_tie = F.abs(approx_diff) <= F.abs(weighted_median) * 1e-9
    return F.coalesce(F.when(is_near_tie, exact_diff.cast("double")), approx_diff)
