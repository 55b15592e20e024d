"""Entity resolution for duplicate orders with different business keys."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import hours_interval, seconds_between
from orderloom.operators.export import item_totals
from orderloom.scaling.components import connected_components
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import (
    prepare_lookup,
    broadcast_if_small,
    join_lookup,
    materialize_if_large,
)
from orderloom.scaling.windows import (
    OrderedGroups,
    last_non_null,
    next_row,
    previous_row,
)

# An order with the same basket and seller within this many hours is treated as a re-entry.
REENTRY_HOURS = 1

_HASH_CHUNK_BITS = 21


def basket_fingerprint() -> Column:
    """Return an aggregate hash that matches for orders with the same (sku, qty, revenue) lines.

    Summing 126 hash bits per line ignores line order, accounts for duplicate lines and avoids
    collecting the basket. The bits are summed in narrow chunks to prevent overflow.
    """
    line_hashes = [F.xxhash64(F.lit(salt), "sku", "qty", "revenue") for salt in (1, 2)]
    chunk_sums = [
        F.sum(
            F.shiftrightunsigned(line_hash, chunk * _HASH_CHUNK_BITS).bitwiseAND(
                (1 << _HASH_CHUNK_BITS) - 1
            )
        )
        for line_hash in line_hashes
        for chunk in range(3)
    ]
    return F.struct(
        *(F.xxhash64(F.lit(salt), F.count("*"), *chunk_sums) for salt in (1, 2))
    )


def normalize_key(key: Column) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters, leaving other letters unchanged."""
    return F.translate(F.trim(key), string.ascii_lowercase, string.ascii_uppercase)


def _group_by_seller_and_basket(orders: DataFrame, items: DataFrame) -> OrderedGroups:
    baskets = item_totals(items, basket=basket_fingerprint())
    with_baskets = orders.where(F.col("seller_id").isNotNull()).join(
        baskets, "order_id"
    )
    candidates = with_baskets.select(
        "order_id", "external_id", "date", "seller_id", "basket", "revenue_sum"
    )
    return OrderedGroups.of(
        materialize_if_large(candidates), ["seller_id", "basket"], ["date", "order_id"]
    )


def _is_within_reentry_window(start_col: str, end_col: str) -> Column:
    return F.coalesce(
        F.col(end_col) - F.col(start_col) <= hours_interval(REENTRY_HOURS), F.lit(False)
    )


def reentered_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders within `REENTRY_HOURS` of the previous order with the same seller and basket."""
    groups = _group_by_seller_and_basket(orders, items)
    lagged = groups.add(earlier=previous_row("order_id", "external_id", "date")).rows
    gap_seconds = seconds_between(F.col("earlier.date"), F.col("date"))
    return lagged.where(_is_within_reentry_window("earlier.date", "date")).select(
        "order_id",
        "external_id",
        F.col("earlier.order_id").alias("earlier_order_id"),
        F.col("earlier.external_id").alias("earlier_external_id"),
        F.floor(gap_seconds).cast("long").alias("gap_seconds"),
        "revenue_sum",
    )


def _build_reentry_edges(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Link each re-entry to the first order of its run, forming star graphs instead of long chains."""
    is_reentry = _is_within_reentry_window("earlier.date", "date")
    runs = (
        _group_by_seller_and_basket(orders, items)
        .add(earlier=previous_row("date"), later=next_row("date"))
        .where(is_reentry | _is_within_reentry_window("date", "later.date"))
        .add(first_of_run=last_non_null(F.when(~is_reentry, F.col("order_id"))))
    )
    return runs.rows.select(
        F.col("order_id").alias("a"), F.col("first_of_run").alias("b")
    )


def _build_key_variant_edges(orders: DataFrame) -> DataFrame:
    """Link orders that share a normalized key to one representative order.

    Raw keys are unique, so every such group includes at least one non-normalized key.
    Only those few rows need to be aggregated.
    """
    normalized = orders.withColumn("key", normalize_key(F.col("external_id")))
    key_variants = normalized.where(F.col("key") != F.col("external_id"))
    representatives = prepare_lookup(
        key_variants.groupBy("key").agg(F.min("order_id").alias("b"))
    )
    return normalized.join(representatives, "key").select(
        F.col("order_id").alias("a"), "b"
    )


def build_identity_clusters(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Assign each order to a cluster of orders linked transitively by key variants or re-entry."""
    orders = materialize(orders.select("order_id", "external_id", "date", "seller_id"))
    edges = _build_key_variant_edges(orders).unionByName(
        _build_reentry_edges(orders, items)
    )
    members = connected_components(edges).withColumnRenamed("node", "order_id")
    clusters = members.groupBy("component").agg(
        F.min("order_id").alias("lowest_id"), F.count("*").alias("size")
    )
    assignments = join_lookup(members, prepare_lookup(clusters), "component")
    return orders.join(broadcast_if_small(assignments), "order_id", "left").select(
        "order_id",
        "external_id",
        F.coalesce("lowest_id", "order_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
