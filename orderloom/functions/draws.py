"""Deterministic pseudorandom values.

Each value is a hash of a seed string, a tag identifying the random variable, and a row key. Unlike
`rand`, this is independent of partitioning, so reruns and task retries produce the same rows.
"""

import hashlib
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_RANDOM_BITS = 52


def seeded_digest(seed: str, tag: str, row_key: Column) -> Column:
    """Return the SHA-256 hex digest of the string `seed:tag:row_key`."""
    return F.sha2(F.concat(F.lit(f"{seed}:{tag}:"), row_key.cast("string")), 256)


def seeded_uniform(seed: str, tag: str, row_key: Column) -> Column:
    """Return a uniform value in [0, 1) that can be reproduced outside Spark with SHA-256."""
    hex_prefix = seeded_digest(seed, tag, row_key).substr(1, _RANDOM_BITS // 4)
    return F.conv(hex_prefix, 16, 10).cast("long") / float(2**_RANDOM_BITS)


class SeededRandom:
    """Generates one independent random value per tag for each row identified by `key_cols`.

    Optimized for bulk data generation: SHA-256 runs once per tag and xxHash once per row.
    """

    def __init__(self, seed: str, *key_cols: Column) -> None:
        self._seed = seed
        self._identity = [column.cast("long") for column in key_cols]

    def uniform(self, tag: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a uniformly distributed double in [`low`, `high`)."""
        tag_seed = hashlib.sha256(f"{self._seed}:{tag}".encode()).digest()[:8]
        row_hash = F.xxhash64(
            F.lit(int.from_bytes(tag_seed, signed=True)), *self._identity
        )
        fraction = F.shiftrightunsigned(row_hash, 64 - _RANDOM_BITS) / float(
            2**_RANDOM_BITS
        )
        return fraction * (high - low) + low

    def whole(self, tag: str, low: Column | int, high: Column | int) -> Column:
        """Return a random integer between `low` and `high`, inclusive."""
        return F.floor(self.uniform(tag) * (high - low + 1)) + low

    def chance(self, tag: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.uniform(tag) < probability

    def pick(self, tag: str, values: Sequence[str | int]) -> Column:
        """Sample one of `values` uniformly at random."""
        return F.lit(list(values))[self.whole(tag, 0, len(values) - 1).cast("int")]

    def weighted(self, tag: str, weights: Mapping[str, float]) -> Column:
        """Sample a key from `weights` with probability proportional to its weight."""
        *bounds, total_weight = accumulate(weights.values())
        sample = self.uniform(tag, 0, total_weight)
        index = sum(((sample >= bound).cast("int") for bound in bounds), F.lit(0))
        return F.lit(list(weights))[index]
