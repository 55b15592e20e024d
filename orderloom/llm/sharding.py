"""Size-balanced sharding using the largest differencing method (Karmarkar and Karp, 1982).

Each group starts as a partial partition with one non-empty shard. The two partitions with the
largest spread are merged, pairing the largest shard of one with the smallest of the other, until
one partition remains.

To distribute the work, groups are assigned in tiers of similar size, largest first. Each tier is
split into blocks that are balanced independently. Each block includes its share of the imbalance
from earlier tiers as an extra partial partition, so it also corrects that imbalance.
"""

import heapq
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.rows import pack_rows, unpack_rows, with_offsets
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import join_lookup

# Sizes within a tier differ by less than this factor, so 64-bit sizes need at most 11 tiers.
TIER_RATIO = 64


def stored_bytes(text: Column | str) -> Column:
    """Return the stored size of `text`: its UTF-8 length (0 if null) plus 8 bytes of framing."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    row_id: Column,
    groups_per_block: int = 8192,
) -> DataFrame:
    """Add `shard` and `slot` columns, balancing the total `size` across shards.

    Rows with the same `group`, including null, share a shard even if the group alone exceeds the
    target size. Slots are consecutive from 0, in a deterministic pseudorandom order derived from
    `row_id` and `group`. Rows that match on both get adjacent slots. A null size counts as 0,
    existing `shard` and `slot` columns are replaced, and empty input gives empty output. Each task
    balances about `groups_per_block` groups.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    # Hash collisions are harmless: the colliding groups just share a shard.
    keyed = pack_rows(
        df,
        group=F.xxhash64(group),
        draw=F.xxhash64(row_id, group),
        size=F.coalesce(size, F.lit(0)).cast("long"),
        weight=F.lit(1),
    )
    metadata = materialize(keyed.drop("row"))
    assignments = _assign_groups_to_shards(metadata, num_shards, groups_per_block)
    indexed = with_offsets(
        join_lookup(keyed, assignments, "group", keys=metadata),
        "shard",
        join_lookup(metadata, assignments, "group"),
    )
    return unpack_rows(indexed.withColumnRenamed("offset", "slot"), "shard", "slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory, partitioned by shard and sorted by slot."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _assign_groups_to_shards(
    df: DataFrame, num_shards: int, groups_per_block: int
) -> DataFrame:
    """Return the `shard` assignment for each `group`."""
    tier = F.floor(F.log(float(TIER_RATIO), F.greatest("size", F.lit(1))))
    groups = df.groupBy("group").agg(F.sum("size").alias("size"))
    groups = materialize(groups.withColumn("tier", tier))
    tier_stats = groups.groupBy("tier").agg(F.count("*"), F.sum("size")).collect()

    loads = np.zeros(num_shards, np.int64)
    assignments = [groups.limit(0).select("group", F.lit(0).alias("shard"))]
    for tier_id, num_groups, total in sorted(tier_stats, reverse=True):
        num_blocks = -(-num_groups // groups_per_block)
        tier_groups = groups.where(F.col("tier") == tier_id)
        assigned = materialize(
            _assign_tier_to_shards(tier_groups, num_blocks, total, loads.copy())
        )
        for shard, load in assigned.groupBy("shard").sum("size").collect():
            loads[shard] += load
        assignments.append(assigned.select("group", "shard"))
    return reduce(DataFrame.union, assignments)


def _assign_tier_to_shards(
    groups: DataFrame, num_blocks: int, total: int, loads: np.ndarray
) -> DataFrame:
    def assign_block(block: pa.Table) -> pa.Table:
        block = block.select(["group", "size"]).sort_by("group")
        sizes = block["size"].to_pylist()
        initial_loads = np.rint(loads * (sum(sizes) / max(total, 1))).astype(np.int64)
        # Permute the shards for each block so that small imbalances do not accumulate.
        order = np.random.default_rng(abs(block["group"][0].as_py())).permutation(
            len(loads)
        )
        shard_ids = order[largest_differencing(sizes, initial_loads[order].tolist())]
        return block.append_column("shard", pa.array(shard_ids, pa.int32()))

    by_block = groups.withColumn("block", F.pmod("group", F.lit(num_blocks))).groupBy(
        "block"
    )
    return by_block.applyInArrow(assign_block, "group long, size long, shard int")


def largest_differencing(sizes: Sequence[int], loads: Sequence[int]) -> np.ndarray:
    """Return a shard index for each of `sizes`, balancing shards given their existing `loads`."""
    num_shards = len(loads)
    # A partition is a list of (sum, members), largest sum first. Shard s is encoded as member ~s.
    empty_shards = [(0, ())] * (num_shards - 1)
    partitions = [[(size, (item,)), *empty_shards] for item, size in enumerate(sizes)]
    partitions.append(
        sorted(((load, (~shard,)) for shard, load in enumerate(loads)), reverse=True)
    )

    heap = [
        (parts[-1][0] - parts[0][0], index, parts)
        for index, parts in enumerate(partitions)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        pairs = zip(first, reversed(second), strict=True)
        parts = sorted(((a[0] + b[0], a[1] + b[1]) for a, b in pairs), reverse=True)
        heapq.heappush(heap, (parts[-1][0] - parts[0][0], index, parts))

    shard_ids = np.empty(len(sizes), np.int64)
    for _, members in heap[0][2]:
        shard_ids[[item for item in members if item >= 0]] = ~min(members)
    return shard_ids
