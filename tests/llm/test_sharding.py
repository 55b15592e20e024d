"""Shards are balanced, never split a group, and number their rows contiguously."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries, sharding
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    read_rows,
)

pytestmark = pytest.mark.side_by_side


def get_shard_sizes(assignments):
    """Validate (group, size, shard, slot) assignments and return the sorted shard sizes in bytes."""
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for group, size, shard, slot in assignments:
        shards_by_group[group].add(shard)
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size or 0
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(shard_sizes.values())


def test_largest_differencing_matches_hand_computed_examples():
    # Differencing 8-7, 6-5, 4-1 and 3-1 leaves an imbalance of 2; greedy assignment leaves 4.
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(sharding.largest_differencing(sizes, [0, 0]), sizes)) == [
        14,
        16,
    ]
    assert list(sharding.largest_differencing([5, 3], [2, 5, 0])) == [2, 0]


def test_largest_differencing_balances_better_than_greedy_assignment():
    sizes = random.Random(0).choices(range(10**5, 10**6), k=1003)
    greedy_sizes = np.zeros(8, int)
    for size in sorted(sizes, reverse=True):
        greedy_sizes[greedy_sizes.argmin()] += size
    shard_sizes = np.bincount(sharding.largest_differencing(sizes, [0] * 8), sizes)
    assert np.ptp(shard_sizes) < np.ptp(greedy_sizes) / 10


@pytest.mark.parametrize("hot_rows", [500, 3000])
def test_multi_block_sharding_balances_hot_key_regardless_of_partitioning(
    strained, hot_rows
):
    rng = random.Random(1)
    rows = [(n, f"g{n}", int(rng.lognormvariate(6, 1.2))) for n in range(6000)]
    rows += [(n, "hot", 1000) for n in range(hot_rows)] + [(None, None, None)] * 3
    docs = make_docs_df(strained, rows, "doc_id long, text string, bytes long")
    first, second = (
        collect_rows(
            sharding.assign_shards(
                input_df, 7, F.col("bytes"), F.col("text"), F.col("doc_id"), 500
            ).select("text", "bytes", "shard", "slot", "doc_id")
        )
        for input_df in (docs, docs.coalesce(1))
    )
    assert_same_rows(first, second)
    shard_sizes = get_shard_sizes(row[:4] for row in first)
    if hot_rows == 3000:
        assert shard_sizes.pop() == 3000 * 1000
    assert shard_sizes[-1] - shard_sizes[0] <= 10


def test_all_edge_case_rows_are_sharded_and_written_in_slot_order(spark, tmp_path):
    size_col = sharding.stored_bytes("text")
    docs = make_docs_df(spark, make_edge_case_rows())
    sharded_df = sharding.assign_shards(
        docs, 3, size_col, F.col("text"), F.col("doc_id")
    )
    assert_extra_columns_preserved(sharded_df, "shard", "slot")
    sharding.write_shards(
        sharded_df.select("doc_id", "text", "shard", "slot"), f"{tmp_path}/out"
    )
    written = []
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        parts = (
            pq.ParquetFile(part).read() for part in sorted(shard_dir.glob("part-*"))
        )
        rows = [row for part in parts for row in part.to_pylist()]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written += [(row["doc_id"], row["text"]) for row in rows]
    assert_same_rows(written, make_edge_case_rows())
    with pytest.raises(ValueError, match="one shard"):
        sharding.assign_shards(docs, 0, size_col, F.col("text"), F.col("doc_id"))


def test_balanced_shards_query_on_sample_documents(spark, samples):
    rows = read_rows(samples / "sf0.01", "documents", "doc_id", "text")
    texts = {doc_id: text.encode() for doc_id, text in rows}
    actual = collect_rows(queries.balanced_shards(spark, samples / "sf0.01"))
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows([(*row[:4], row[6]) for row in actual], expected)
    shard_sizes = get_shard_sizes(
        (texts[row[0]], row[1], row[4], row[5]) for row in actual
    )
    assert len(shard_sizes) == 24 and shard_sizes[-1] < 1.001 * shard_sizes[0]
