"""Market basket analysis. A basket is the set of distinct SKUs in one order."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import ratio
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import prepare_lookup, broadcast_if_small, join_lookup
from orderloom.scaling.windows import get_top_n_per_group

# Large baskets are split into tiles of about this many SKUs before pairs are generated.
TILE_SKUS = 64


def _get_basket_items(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (order_id, sku) rows and the number of baskets."""
    basket_items = materialize(lines.select("order_id", "sku").distinct())
    return basket_items, basket_items.select("order_id").distinct().count()


def _find_frequent_skus(basket_items: DataFrame, min_orders: int) -> DataFrame:
    counts = basket_items.groupBy("sku").agg(F.count("*").alias("orders"))
    return prepare_lookup(counts.where(F.col("orders") >= min_orders))


def find_frequent_itemsets(
    lines: DataFrame, one_in: int = 1000, min_orders: int = 5
) -> DataFrame:
    """Find multi-SKU itemsets with support >= 1 / `one_in` and at least `min_orders` orders.

    Infrequent SKUs are filtered out first. At most `one_in` times the mean basket size can be
    frequent, which bounds both each collected basket and the SKU list FP-growth sends to its tasks.
    """
    basket_items, basket_count = _get_basket_items(lines)
    min_count = max(min_orders, -(-basket_count // one_in))
    baskets = materialize(
        join_lookup(
            basket_items,
            _find_frequent_skus(basket_items, min_count),
            "sku",
            "left_semi",
        )
        .groupBy("order_id")
        .agg(F.collect_list("sku").alias("items"))
        .where(F.size("items") >= 2)
        .select("items")
    )
    eligible_count = baskets.count()
    if eligible_count < min_count:
        itemsets = baskets.limit(0).withColumn("freq", F.lit(0).cast("long"))
    else:
        # FP-growth rounds minSupport * basket count up; subtract 0.5 to guard against float error.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / eligible_count)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.where(F.size("items") >= 2).select(
        F.array_join(F.sort_array("items"), "|").alias("skus"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("orders_count"),
        ratio("freq", F.lit(basket_count)).alias("support"),
    )


def sku_pairs(
    lines: DataFrame, min_orders: int = 3, tile_skus: int = TILE_SKUS
) -> DataFrame:
    """Return exact counts, confidence and lift for SKU pairs in at least `min_orders` baskets.

    To avoid quadratic blowup on very large baskets, each SKU's `min_orders - 1` largest oversized
    baskets are deferred (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Every qualifying
    pair is still generated as a candidate from the smallest basket containing both SKUs. Only
    those candidates are then looked up in the deferred baskets.
    """
    basket_items, basket_count = _get_basket_items(lines)
    frequent_skus = _find_frequent_skus(basket_items, min_orders)
    oversized = prepare_lookup(
        _basket_sizes(basket_items).where(F.col("size") > tile_skus)
    )
    basket_items = join_lookup(basket_items, frequent_skus, "sku", "left_semi")

    oversized_items = materialize(basket_items.join(oversized, "order_id"))
    deferred_items = get_top_n_per_group(
        oversized_items, ["sku"], [F.desc("size"), "order_id"], min_orders - 1
    )
    prefix_items = oversized_items.join(
        deferred_items, ["order_id", "sku"], "left_anti"
    ).drop("size")
    prefix_items = prefix_items.join(
        prepare_lookup(_basket_sizes(prefix_items)), "order_id"
    )
    regular_items = basket_items.join(oversized, "order_id", "left_anti").withColumn(
        "size", F.lit(1)
    )
    candidates = _count_pairs(
        regular_items.unionByName(prefix_items), F.ceil(F.col("size") / tile_skus)
    )

    deferred_by_sku = deferred_items.groupBy("sku").agg(
        F.collect_list("order_id").alias("held")
    )
    pairs = _add_deferred_pair_counts(
        candidates, prepare_lookup(deferred_by_sku), broadcast_if_small(oversized_items)
    )
    pairs = _join_sku_attribute(
        pairs.where(F.col("pair_orders") >= min_orders), frequent_skus, "orders"
    )
    confidence = ratio("pair_orders", "orders_a")
    return pairs.select(
        "sku_a",
        "sku_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        confidence.alias("confidence"),
        ratio(confidence * basket_count, "orders_b").alias("lift"),
    )


def _basket_sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("order_id").agg(F.count("*").alias("size"))


def _join_sku_attribute(pairs: DataFrame, skus: DataFrame, column: str) -> DataFrame:
    """Look up `column` for both SKUs of each pair, as `<column>_a` and `<column>_b`."""
    for side in "ab":
        renamed = skus.select("sku", column).toDF(f"sku_{side}", f"{column}_{side}")
        pairs = pairs.join(renamed, f"sku_{side}", "left")
    return pairs


def _count_pairs(basket_items: DataFrame, tile_count: Column) -> DataFrame:
    """Count the baskets in which two SKUs co-occur, processing one pair of tiles at a time."""
    tile = F.col("tile")
    other_tile = F.col("other_tile")
    low_tile = F.least(tile, other_tile)
    high_tile = F.greatest(tile, other_tile)
    tile_pairs = (
        basket_items.withColumn("tile", F.pmod(F.xxhash64("sku"), tile_count))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), tile_count - 1)))
        .groupBy("order_id", low_tile.alias("low"), high_tile.alias("high"))
        .agg(
            F.collect_list(F.when(tile <= other_tile, F.col("sku"))).alias("low_skus"),
            F.collect_list(F.when(tile >= other_tile, F.col("sku"))).alias("high_skus"),
        )
    )
    return (
        tile_pairs.withColumn("one", F.explode("low_skus"))
        .withColumn("two", F.explode("high_skus"))
        .where((F.col("low") < F.col("high")) | (F.col("one") < F.col("two")))
        .groupBy(
            F.least("one", "two").alias("sku_a"),
            F.greatest("one", "two").alias("sku_b"),
        )
        .agg(F.count("*").alias("met"))
    )


def _add_deferred_pair_counts(
    candidates: DataFrame, deferred_by_sku: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Compute `pair_orders` by adding co-occurrences in baskets deferred for either SKU."""
    empty_array = F.array().cast("array<bigint>")
    deferred_a = F.coalesce("held_a", empty_array)
    deferred_b = F.coalesce("held_b", empty_array)
    in_a, in_b = (
        F.array_contains(order_ids, F.col("order_id"))
        for order_ids in (deferred_a, deferred_b)
    )
    pairs = materialize(_join_sku_attribute(candidates, deferred_by_sku, "held"))
    one_sided_matches = (
        pairs.withColumn("order_id", F.explode(F.concat(deferred_a, deferred_b)))
        .where(in_a != in_b)
        .withColumn("sku", F.when(in_a, F.col("sku_b")).otherwise(F.col("sku_a")))
        .join(basket_items, ["order_id", "sku"], "left_semi")
        .select("sku_a", "sku_b", F.lit(1).alias("met"))
    )
    both_deferred_count = F.size(F.array_intersect(deferred_a, deferred_b))
    return (
        pairs.select(
            "sku_a", "sku_b", (F.col("met") + both_deferred_count).alias("met")
        )
        .unionByName(one_sided_matches)
        .groupBy("sku_a", "sku_b")
        .agg(F.sum("met").alias("pair_orders"))
    )
