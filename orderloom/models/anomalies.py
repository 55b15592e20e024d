"""Rank anomalous orders by the empirical tail probabilities of their features.

The model consists of a baseline price per product and a log-scale histogram per feature. An order's
surprisal for a feature is the negative log of the fraction of orders that are at least as extreme
(based on ECOD; Li et al., 2022). The score is the L2 norm of the surprisals, so one extreme feature
outweighs several mild ones. Histograms use exact counts, so results are reproducible.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import ratio
from orderloom.functions.times import hours_between
from orderloom.model import OrderTables
from orderloom.operators.export import order_totals_with_seller
from orderloom.operators.quality import BAD_QUANTITY, MISSING_REFERENCE, SOLD_BELOW_COST
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import join_lookup, materialize_if_large
from orderloom.scaling.windows import with_window_measures, row_number
from orderloom.sources.store import Snapshot, TableStore

USUAL_PRICES = "usual_prices"
ANOMALY_PROFILE = "anomaly_profile"
_LINE_FEATURES = (
    "largest_qty",
    "revenue_sum",
    "highest_markup_pct",
    "price_deviation_pct",
)
FEATURES = ("items_count", *_LINE_FEATURES, "delivery_hours", "update_hours")
# At this resolution, a feature's full range spans at most a few thousand bins.
_BINS_PER_DOUBLING = 4
_LOG_SCALE = 1_000


def train_anomaly_model(store: TableStore, tables: OrderTables) -> DataFrame:
    """Fit and publish a profile of the unflagged orders; return `score_orders` for all orders."""
    mean_log_price = ratio(F.sum(_log_price()), F.count(_log_price())).alias("usual")
    with store.commit() as commit:
        commit.replace(USUAL_PRICES, tables.items.groupBy("sku").agg(mean_log_price))
        features = materialize(_build_order_features(tables, commit.read(USUAL_PRICES)))
        bins = features.where("NOT flagged").select(
            [_signed_log_bin(F.col(name)).alias(name) for name in FEATURES]
        )
        grouped = (
            bins.unpivot([], list(FEATURES), "trait", "bin")
            .dropna()
            .groupBy("trait", "bin")
        )
        commit.replace(ANOMALY_PROFILE, grouped.count())
    return _with_anomaly_score(features, store.read(ANOMALY_PROFILE))


def score_orders(snapshot: Snapshot, tables: OrderTables) -> DataFrame:
    """Return deduplicated orders with `FEATURES`, `score` and `main_reason`, using a stored model.

    `flagged` marks orders that already fail the quantity, margin or reference check.
    """
    return _with_anomaly_score(
        _build_order_features(tables, snapshot.read(USUAL_PRICES)),
        snapshot.read(ANOMALY_PROFILE),
    )


def rank_anomalies(scored: DataFrame) -> DataFrame:
    """Add `anomaly_rank`: 1 for the most anomalous unflagged order, and null for flagged orders."""
    sort_keys = [F.col("flagged"), -F.col("score"), "order_id"]
    ranked = with_window_measures(
        materialize_if_large(scored), [], sort_keys, anomaly_rank=row_number()
    )
    return ranked.withColumn(
        "anomaly_rank", F.when(~F.col("flagged"), F.col("anomaly_rank"))
    )


def _log_price() -> Column:
    return F.rint(F.log(ratio("revenue", "qty")) * _LOG_SCALE).cast("long")


def _build_order_features(tables: OrderTables, baseline_prices: DataFrame) -> DataFrame:
    deviation = F.max(F.abs(_log_price() - F.col("usual"))) / _LOG_SCALE
    totals = order_totals_with_seller(
        tables._replace(
            items=join_lookup(tables.items, baseline_prices, "sku", "left")
        ),
        faults=F.count_if(BAD_QUANTITY.condition | SOLD_BELOW_COST.condition),
        largest_qty=F.max("qty"),
        highest_markup_pct=(F.max(ratio("revenue", "cost")) - 1) * 100,
        price_deviation_pct=F.expm1(deviation) * 100,
    )
    flagged = ((F.col("faults") > 0) | MISSING_REFERENCE.condition).alias("flagged")
    # Null out line features for empty orders, so they are penalized once for `items_count` and not
    # again for each zero total.
    line_features = {
        name: F.when(F.col("items_count") > 0, F.col(name)) for name in _LINE_FEATURES
    }
    return (
        totals.withColumns(line_features)
        .withColumn(
            "delivery_hours", hours_between(F.col("date"), F.col("delivered_at"))
        )
        .withColumn("update_hours", hours_between(F.col("date"), F.col("updated_at")))
        .select("order_id", flagged, *(F.col(name).cast("double") for name in FEATURES))
    )


def _with_anomaly_score(features: DataFrame, profile: DataFrame) -> DataFrame:
    histograms = defaultdict(dict)
    for feature, bin_index, count in profile.collect():
        histograms[feature][bin_index] = count
    surprisals = {
        f"{name}_surprise": _surprisal(_signed_log_bin(F.col(name)), histograms[name])
        for name in FEATURES
    }
    reasons = (
        F.struct(F.col(f"{name}_surprise").alias("size"), F.lit(name))
        for name in FEATURES
    )
    top_reason = F.greatest(*reasons).cast("struct<size: double, trait: string>")
    return features.withColumns(surprisals).select(
        *features.columns,
        F.sqrt(sum(F.col(name) ** 2 for name in surprisals)).alias("score"),
        top_reason["trait"].alias("main_reason"),
    )


def _surprisal(bin_index: Column, histogram: Mapping[int, int]) -> Column:
    """Return a bin's surprisal: 0 for null or the median bin, still growing past the fitted range."""
    if not histogram:
        return F.lit(0.0)
    bins = range(min(histogram) - 1, max(histogram) + 2)
    n_orders = sum(histogram.values())
    bin_counts = [histogram.get(index, 0) for index in bins]
    tail_counts = (
        min(cumulative_count, n_orders - cumulative_count + bin_count)
        for bin_count, cumulative_count in zip(
            bin_counts, accumulate(bin_counts), strict=True
        )
    )
    # Use a pseudocount of 0.5 for empty tails.
    surprisals = [
        max(0.0, math.log(n_orders / max(2 * count, 1))) for count in tail_counts
    ]
    clamped_bin = F.greatest(F.least(bin_index, F.lit(bins[-1])), F.lit(bins[0]))
    out_of_range_penalty = F.abs(bin_index - clamped_bin) / _BINS_PER_DOUBLING
    return F.coalesce(
        F.lit(surprisals)[clamped_bin - bins[0]] + out_of_range_penalty, F.lit(0.0)
    )


def _signed_log_bin(value: Column) -> Column:
    """Return a sign-preserving log-scale bin, so negative durations sort below all others."""
    return (
        F.signum(value) * F.ceil(F.log2(F.abs(value) + 1) * _BINS_PER_DOUBLING)
    ).cast("int")
