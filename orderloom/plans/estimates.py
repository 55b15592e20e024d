"""Approximate queries that trade accuracy for speed, and reproducible sampling."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.amounts import cast_decimals_to_double
from orderloom.model import Period
from orderloom.operators import estimates
from orderloom.operators.export import order_export, latest_order_lines, with_totals
from orderloom.operators.versions import get_winning_orders
from orderloom.plans.defaults import DEFAULT_PERIOD, DEFAULT_SEED
from orderloom.plans.shared_sql import EXPORT
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import build_key_filter
from orderloom.sources.folder import DataFolder


def approx_summary_counts(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate distinct order and product counts per channel and seller, with channel totals."""
    return estimates.estimate_distinct_counts(
        order_export(DataFolder(spark, data_dir).tables, period)
    )


def approx_rolling_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders per channel and day over trailing 7-day and 90-day windows."""
    return estimates.estimate_rolling_distinct_keys(
        DataFolder(spark, data_dir).versions
    )


def approx_margin_quantiles(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate quantiles of the period's order line margins per channel."""
    data = DataFolder(spark, data_dir)
    return estimates.estimate_margin_quantiles(
        latest_order_lines(data.versions, data.items, period)
    )


def heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs that appear on at least 0.5% of all raw order lines, with estimated counts."""
    return estimates.find_heavy_hitter_skus(DataFolder(spark, data_dir).items)


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    seed: str = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible 2% sample of each channel's orders in the period for manual audit."""
    data = DataFolder(spark, data_dir)
    sampled_orders = estimates.audit_sample(
        get_winning_orders(data.versions, period), seed
    )
    sample = materialize(
        sampled_orders.select("order_id", "external_id", "channel", "sample_weight")
    )
    lines = data.items.transform(build_key_filter(sample.select("order_id")))
    return cast_decimals_to_double(with_totals(sample, lines)).select(
        "order_id",
        "external_id",
        "channel",
        "sample_weight",
        "items_count",
        "margin_sum",
    )


AUDIT_SAMPLE_SQL = f"""
WITH drawn AS (
    SELECT order_id, external_id, channel, count(sku) AS items_count,
           coalesce(sum(margin), 0)::DOUBLE AS margin_sum,
           count(*) OVER (PARTITION BY channel) AS n,
           row_number() OVER (PARTITION BY channel ORDER BY sha256('demo:audit:' || order_id))
               AS place
    FROM {EXPORT} GROUP BY order_id, external_id, channel)
SELECT order_id, external_id, channel, n / ceil(n / 50) AS sample_weight, items_count, margin_sum
FROM drawn WHERE place <= ceil(n / 50)"""
