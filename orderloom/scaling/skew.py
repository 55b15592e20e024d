"""Skew-aware joins using hot key detection, broadcasting and salting."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.scaling.scratch import materialize

# Session settings: the per-task row limit for a single key, and the broadcast size threshold.
GROUP_ROWS_SETTING = "spark.orderloom.groupRows"
DEFAULT_GROUP_ROWS = 100_000
BROADCAST_BYTES_SETTING = "spark.orderloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 << 20

# Expected number of sampled rows per task-sized group of rows.
SAMPLES_PER_GROUP = 16

MAX_HOT_KEYS = 10_000
_MAX_SALTS = 1024
# Bloom filter size bounds, in 64-bit words. The maximum supports about 20 million keys.
_MIN_FILTER_WORDS = 1 << 16
_MAX_FILTER_WORDS = 1 << 21
# This load factor gives a false positive rate of about 1%.
_KEYS_PER_WORD = 4
_TYPICAL_ROW_BYTES = 100


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return how many rows of a single key a task may process before the key is considered hot."""
    return _get_int_setting(df, GROUP_ROWS_SETTING, DEFAULT_GROUP_ROWS)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the input files of `df`. Sources of unknown size count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the inputs of `df` are small enough to ignore skew. Triggers no Spark job."""
    return _estimate_input_bytes(df) <= get_hot_key_threshold(df) * _TYPICAL_ROW_BYTES


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless it is small enough that recomputing is cheaper."""
    return df if fits_one_task(df) else materialize(df)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the input files of `df` are within the broadcast threshold."""
    return _estimate_input_bytes(df) <= _get_int_setting(
        df, BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast `df` if within the threshold. Otherwise Spark shuffles and AQE splits hot keys."""
    return F.broadcast(df) if can_broadcast(df) else df


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare an aggregate of a large input for use as the lookup side of a join.

    Spark would only learn its size after starting to shuffle the large side. Materializing it
    first shows whether it can be broadcast, which avoids that shuffle.
    """
    if not fits_one_task(df):
        # Rebalance to avoid writing a few rows as thousands of small files.
        df = materialize(df.hint("rebalance"))
    return broadcast_if_small(df)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of `key` with too many rows for one task, estimated from a small sample.

    A value is hot if it has at least twice `get_hot_key_threshold` rows and at least
    1 / `MAX_HOT_KEYS` of all rows, which limits the result to `MAX_HOT_KEYS` values.
    """
    keys = df.select(key)
    if fits_one_task(keys):
        return []
    sample = keys.sample(
        min(1.0, SAMPLES_PER_GROUP / get_hot_key_threshold(df)), seed=0
    ).dropna()
    counts = sample.groupBy(key).count()
    # Group values below the threshold under null so they still count toward the sample size.
    candidate = F.when(F.col("count") >= 2 * SAMPLES_PER_GROUP, F.col(key))
    top_counts = (
        counts.groupBy(candidate.alias(key))
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )
    sample_size = sum(count for _, count in top_counts)
    return [
        value
        for value, count in top_counts
        if value is not None and count * MAX_HOT_KEYS >= sample_size
    ]


def join_children(
    parents: DataFrame, children: DataFrame, key: str, how: str
) -> DataFrame:
    """Join `parents` to `children` one-to-many on `key`; `how` is `inner` or `left`.

    AQE cannot split the right side of a left join, or a join whose partitioning is reused by an
    aggregate. Hot keys therefore use a separate join that broadcasts their parent rows (at most
    `MAX_HOT_KEYS`), so their child rows are not shuffled.
    """
    hot_keys = find_hot_keys(children, key)
    if not hot_keys:
        return parents.join(children, key, how)
    is_hot = F.col(key).isin(hot_keys)
    is_cold = ~is_hot | F.col(key).isNull()
    cold_joined = parents.where(is_cold).join(children.where(is_cold), key, how)
    hot_joined = children.where(is_hot).join(F.broadcast(parents.where(is_hot)), key)
    return cold_joined.unionByName(hot_joined)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keys: DataFrame | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join a large `df` to a `lookup` with few rows per `key` (inner, left, semi or anti).

    The lookup is broadcast if within the threshold. Otherwise rows with a hot or null key are
    salted by partition ID, and their lookup rows are replicated for every salt. Hot keys are
    detected in `keys`, a DataFrame with the same keys that is cheaper to scan, defaulting to `df`.
    """
    if can_broadcast(lookup):
        return df.join(F.broadcast(lookup), [key, *also_on], how)
    is_hot = F.col(key).isin(
        find_hot_keys(df if keys is None else keys, key)
    ) | F.isnull(key)
    num_salts = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted = df.withColumn("_salt", salt)
    replicated = lookup.withColumn("_salt", all_salts)
    return salted.join(replicated, [key, *also_on, "_salt"], how).drop("_salt")


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a function that filters a DataFrame to the values in the single column of `keys`.

    Very few non-matching rows are shuffled. The min and max key are pushed down to the scan for
    file skipping. If the keys are too large to broadcast, rows are prefiltered with a bounded-size
    Bloom filter that sets three bits per key in one word. Large prefiltered results are
    materialized, so the filter is broadcast only once however often they are read.
    """
    (key,) = keys.columns
    keys = materialize(keys.distinct())
    min_key, max_key, key_count = keys.agg(F.min(key), F.max(key), F.count(key)).first()
    num_words = min(
        max(key_count // _KEYS_PER_WORD, _MIN_FILTER_WORDS), _MAX_FILTER_WORDS
    )
    word_index = F.pmod(F.xxhash64(key), F.lit(num_words))
    bit_mask = F.expr(
        " | ".join(f"shiftleft(1L, shiftright(hash({key}), {n}))" for n in (0, 6, 12))
    )

    def filter_by_keys(df: DataFrame) -> DataFrame:
        candidates = df.where(F.col(key).between(min_key, max_key))
        if not can_broadcast(keys):
            bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bit_mask).alias("_bits")
            )
            might_contain = (word_index == F.col("_word")) & (
                F.col("_bits").bitwiseAND(bit_mask) == bit_mask
            )
            candidates = materialize_if_large(
                candidates.join(F.broadcast(bloom_filter), might_contain, "left_semi")
            )
        return join_lookup(candidates, keys, key, "left_semi").select(df.columns)

    return filter_by_keys
