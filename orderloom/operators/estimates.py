"""Approximate aggregations using fixed-size mergeable sketches, and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import ratio
from orderloom.functions.draws import seeded_digest

# 2^14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# This many counters keep the frequency error below 0.04% of the total row count.
FREQUENCY_COUNTERS = 10_000
# Per-partition frequency sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256
# Length of the digest prefix used to bucket rows; sampling sorts only within a bucket.
_BUCKET_DIGITS = 4


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of non-null values, hashed first so empty strings are counted."""
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)


def estimate_distinct_counts(export: DataFrame) -> DataFrame:
    """Estimate distinct orders and SKUs per channel and known seller, with channel subtotals.

    Subtotal rows have a null seller and are computed by merging the per-seller sketches.
    """
    sketches = (
        export.where(F.col("seller").isNotNull())
        .groupBy("channel", "seller")
        .agg(
            F.count("sku").alias("lines"),
            distinct_sketch("order_id").alias("orders"),
            distinct_sketch("sku").alias("skus"),
        )
    )
    return sketches.groupingSets(
        [["channel", "seller"], ["channel"]], "channel", "seller"
    ).agg(
        F.sum("lines").alias("items_count"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("skus")).alias("approx_skus"),
    )


def estimate_rolling_distinct_keys(
    versions: DataFrame, window_days: Sequence[int] = (7, 90)
) -> DataFrame:
    """Estimate distinct keys per channel and day over trailing windows of calendar days."""
    daily_sketches = versions.groupBy(
        "channel", F.to_date("date").alias("order_day")
    ).agg(
        F.count("*").alias("version_count"),
        distinct_sketch("external_id").alias("keys"),
    )
    day_window = Window.partitionBy("channel").orderBy(F.unix_date("order_day"))
    estimates = {
        f"approx_keys_{days}d": F.hll_sketch_estimate(
            F.hll_union_agg("keys").over(day_window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return daily_sketches.withColumns(estimates).drop("keys")


def estimate_margin_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate line margin percentiles, returning one row per channel and percentile."""
    probabilities = [percentile / 100 for percentile in percentiles]
    margins = F.percentile_approx(
        F.col("margin").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    margin_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "margins")
    return (
        lines.groupBy("channel")
        .agg(F.count("*").alias("items_count"), margins.alias("margins"))
        .select("*", F.explode(margin_by_percentile).alias("pct", "approx_margin"))
        .select("channel", "pct", "items_count", "approx_margin")
    )


def find_heavy_hitter_skus(items: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find SKUs on at least `min_share` of all lines in one pass, using a frequent-items sketch.

    The threshold is lowered by 10% so that underestimated SKUs are not missed.
    """
    threshold = 0.9 * min_share
    num_counters = max(FREQUENCY_COUNTERS, round(50 / min_share))
    sketches = items.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("lines"),
        F.expr(f"approx_top_k_accumulate(sku, {num_counters})").alias("sketch"),
    )
    # Empty input cannot be combined. Unlike a global aggregate, a constant key yields no row for it.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("lines").alias("total_items"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    top_skus = F.expr(f"approx_top_k_estimate(sketch, {round(2 / threshold)})")
    return (
        merged.select("total_items", F.inline(top_skus))
        .where(F.col("count") >= F.col("total_items") * threshold)
        .select(
            F.col("item").alias("sku"),
            F.col("count").alias("approx_items"),
            "total_items",
        )
    )


def audit_sample(orders: DataFrame, seed: str, one_in: int = 50) -> DataFrame:
    """Sample 1 / `one_in` of each channel's orders (rounded up) by lowest seeded digest.

    Digests are uniformly distributed, so their prefixes split a channel of any size into even
    buckets. Cumulative counts identify the buckets in the sample, and only those are ranked.
    """
    digest = seeded_digest(seed, "audit", F.col("order_id"))
    bucketed = orders.withColumn("bucket", digest.substr(1, _BUCKET_DIGITS))
    channel_window = Window.partitionBy("channel")
    selected_buckets = (
        bucketed.groupBy("channel", "bucket")
        .count()
        .withColumn("population", F.sum("count").over(channel_window))
        .withColumn(
            "before",
            F.sum("count").over(channel_window.orderBy("bucket")) - F.col("count"),
        )
        .withColumn("quota", F.ceil(F.col("population") / one_in))
        .where(F.col("before") < F.col("quota"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("channel", "bucket").orderBy(digest)
    )
    return (
        bucketed.join(selected_buckets, ["channel", "bucket"])
        .withColumn("place", F.col("before") + rank_in_bucket)
        .where(F.col("place") <= F.col("quota"))
        .select(*orders.columns, ratio("population", "quota").alias("sample_weight"))
    )
