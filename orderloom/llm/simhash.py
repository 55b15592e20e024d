"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Identical fingerprints are deduplicated first. The 64 bits are split into `max_distance + 2` blocks,
so any two fingerprints within that Hamming distance match on at least two blocks. Each pair of
blocks is the bucket key of one hash table. Fingerprints in a bucket are compared using bit slicing.
Oversized buckets are split into tiles, and each pair of tiles is compared in its own task. A task
emits only enough edges to preserve connectivity, rather than all matching pairs.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.bit_slices import find_component_roots
from orderloom.llm.rows import pack_rows, unpack_rows
from orderloom.llm.tasks import map_texts
from orderloom.scaling.components import connected_components
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import join_lookup
from orderloom.scaling.windows import get_top_n_per_group

SHINGLE_WORDS, MAX_DISTANCE = 3, 3
TILE_SIZE = 16_384

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_KEY_BLOCKS = 2
_SAMPLES_PER_TILE = 64


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of `text` as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes. Text shorter than a shingle is treated as a single shingle.
    Null text and text with no words have fingerprint 0.
    """

    def fingerprint_chunk(texts: list[bytes]) -> np.ndarray:
        bits = [_majority_bits(text.lower().split(), shingle_words) for text in texts]
        return np.packbits(bits, bitorder="little").view(np.int64)

    return map_texts(text, fingerprint_chunk, "long")


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, num_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > num_shingles


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Cluster `docs` by `text`, returning `doc_id`, `fingerprint` and `component_id` for each row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the smallest `doc_id` in the connected component, and is null only if all its ids are null.
    Texts with no words form one cluster, duplicate rows are kept, and other columns are ignored.
    """
    hashes = _materialize_fingerprints(docs, F.col("doc_id"), shingle_words)
    canonical_ids = _min_per_component(hashes, F.col("doc_id"), max_distance, tile_size)
    clusters = join_lookup(hashes, canonical_ids, "fingerprint", "left")
    component_id = F.coalesce("least", "doc_id").alias("component_id")
    return clusters.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one unmodified row per cluster, as defined by `cluster_near_duplicates`.

    The row with the smallest `doc_id` is kept, with nulls ordered last. Ties are broken by a hash
    of the text, then by a hash of the whole row.
    """
    row_key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    hashes = _materialize_fingerprints(docs, row_key.alias("key"), shingle_words)
    canonical_keys = _min_per_component(hashes, F.col("key"), max_distance, tile_size)
    # A key needs deduplication if it is not canonical, or is canonical but shared by several rows.
    duplicate_keys = materialize(
        join_lookup(hashes, canonical_keys, "fingerprint")
        .groupBy(
            F.to_json("key").alias("key"),
            (F.col("key") == F.col("least")).alias("wins"),
        )
        .count()
        .where("NOT wins OR count > 1")
    )
    keyed = pack_rows(docs, key=F.to_json(row_key))
    keys = hashes.select(F.to_json("key").alias("key"))
    deduped = join_lookup(keyed, duplicate_keys.select("key"), "key", "left_anti", keys)
    tied_keys = duplicate_keys.where("wins").select("key")
    if not tied_keys.isEmpty():
        ties = join_lookup(keyed, tied_keys, "key", "left_semi", keys)
        deduped = deduped.unionByName(
            get_top_n_per_group(ties, ["key"], [F.xxhash64(F.to_json("row"))])
        )
    return unpack_rows(deduped)


def _materialize_fingerprints(
    docs: DataFrame, id_col: Column, shingle_words: int
) -> DataFrame:
    return materialize(
        docs.select(id_col, fingerprint("text", shingle_words).alias("fingerprint"))
    )


def _min_per_component(
    hashes: DataFrame, value: Column, max_distance: int, tile_size: int
) -> DataFrame:
    """Map each `fingerprint` to its cluster's minimum `value` (`least`).

    Single-row clusters are omitted.
    """
    grouped = hashes.groupBy("fingerprint")
    distinct = materialize(
        grouped.agg(F.min(value).alias("own"), F.count("*").alias("rows"))
    )
    edges = find_spanning_edges(distinct.select("fingerprint"), max_distance, tile_size)
    components = connected_components(edges).toDF("fingerprint", "component")
    clustered = materialize(
        join_lookup(distinct, components, "fingerprint", "left")
        .where("rows > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    minimums = materialize(
        clustered.groupBy("component").agg(F.min("own").alias("least"))
    )
    return materialize(
        join_lookup(clustered, minimums, "component").select("fingerprint", "least")
    )


def find_spanning_edges(
    hashes: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values.

    The edges give the same connected components as all pairs within `max_distance` would.
    """
    blocks = np.array_split(np.arange(64, dtype=np.uint64), max_distance + _KEY_BLOCKS)
    masks = [np.bitwise_or.reduce(1 << block).view(np.int64) for block in blocks]
    # Bucket hash collisions are harmless: they only add extra comparisons.
    buckets = [
        F.xxhash64(
            F.lit(table_id), F.col("fingerprint").bitwiseAND(int(sum(key_masks)))
        )
        for table_id, key_masks in enumerate(combinations(masks, _KEY_BLOCKS))
    ]
    bucket = F.explode(F.array(*buckets)).alias("bucket")

    # The tile count does not affect connectivity, so estimated bucket sizes are sufficient.
    sample_factor = max(1, tile_size // _SAMPLES_PER_TILE)
    sample = hashes.where(
        F.pmod(F.hash("fingerprint"), F.lit(sample_factor)) == 0
    ).select(bucket)
    num_tiles = (
        F.ceil(F.count("*") * sample_factor / tile_size).cast("int").alias("tiles")
    )
    oversized = materialize(sample.groupBy("bucket").agg(num_tiles).where("tiles > 1"))

    entries = join_lookup(
        hashes.select("fingerprint", bucket), oversized, "bucket", "left"
    )
    replicated = (
        entries.fillna({"tiles": 1})
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    )
    tiled = replicated.select(
        "bucket",
        F.least("own", "other").cast("int").alias("low"),
        F.greatest("own", "other").cast("int").alias("high"),
        (F.col("own") > F.col("other")).alias("second"),
        "fingerprint",
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_tile_edges(batch, max_distance)
            for batch in _rebatch_by_tile_group(batches)
        )

    sorted_df = tiled.repartition("bucket", "low", "high").sortWithinPartitions(
        *tiled.columns[:4]
    )
    return sorted_df.mapInArrow(find_edges, "a long, b long")


def _find_tile_group_starts(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch[name].to_numpy() for name in ("bucket", "low", "high")])
    return np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])


def _rebatch_by_tile_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile group (one or two tiles of a bucket) spans batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        if last_start := _find_tile_group_starts(combined)[-1]:
            yield combined[:last_start]
        pending = [combined[last_start:]]
    yield from pending


def _find_tile_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Find edges within each single-tile group and between the tiles of each two-tile group."""
    hashes = batch["fingerprint"].to_numpy()
    indices = np.arange(len(batch))
    offsets = _find_tile_group_starts(batch)
    sizes = np.diff(offsets, append=len(batch))
    ends = np.repeat(offsets + sizes, sizes)
    is_second = batch["second"].to_numpy(zero_copy_only=False)
    second_starts = ends - np.repeat(
        np.add.reduceat(is_second.astype(np.int64), offsets), sizes
    )
    is_single_tile = batch["low"].to_numpy() == batch["high"].to_numpy()
    starts = np.select([is_single_tile, is_second], [indices + 1, ends], second_starts)

    roots = find_component_roots(hashes.view(np.uint64), starts, ends, max_distance)
    is_non_root = roots != indices
    return pa.record_batch({"a": hashes[roots[is_non_root]], "b": hashes[is_non_root]})
