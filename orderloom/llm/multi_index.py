"""Binary encoding by iterative quantization (Gong and Lazebnik, 2011), with multi-index search.

Multi-index hashing (Norouzi, Punjani and Fleet, 2012) splits a code into `m` substrings, each with
its own hash table. By the pigeonhole principle, a code within radius `r` of a query is within
`r // m` of it in one of the first `r % m + 1` substrings, or strictly closer in another. Each
radius increment therefore probes one more Hamming shell in a single table.
"""

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from orderloom.llm.tasks import concat_ranges

_ROTATION_STEPS = 30


@dataclass(frozen=True)
class Quantizer:
    """Encodes unit vectors as binary codes using the signs of their centred, rotated components."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int) -> "Quantizer":
        """Fit enough rotations of the PCA axes to cover `bits`, minimizing quantization error."""
        centre = sample.mean(axis=0)
        centred = sample - centre
        axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
        projected = centred @ axes
        num_axes = axes.shape[1]
        rng, rotations = np.random.default_rng(0), []
        for _ in range(0, bits, num_axes):
            rotation = np.linalg.qr(rng.normal(size=(num_axes, num_axes)))[0]
            for _ in range(_ROTATION_STEPS):
                u, _, vh = np.linalg.svd(
                    projected.T @ np.sign(projected @ rotation) + rotation
                )
                rotation = u @ vh
            rotations.append(rotation)
        return cls(centre, axes @ np.hstack(rotations)[:, :bits])

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of packed 64-bit words."""
        return np.packbits((vectors - self.centre) @ self.projection > 0, axis=1).view(
            np.uint64
        )

    def radius(self, query: np.ndarray, cosine: float, confidence: float) -> int:
        """Estimate the Hamming radius covering a vector with similarity `cosine` to `query`.

        The bound holds with probability `confidence`. Each bit differs with probability theta / pi,
        where theta is the angle between the two vectors relative to the centre.
        """
        half_chord = np.sqrt(max(0.0, 1 - cosine) / 2)
        centred_norm = max(np.linalg.norm(query - self.centre), half_chord, 1e-300)
        flip_prob = 2 * np.arcsin(half_chord / centred_norm) / np.pi
        bits = self.projection.shape[1]
        margin = NormalDist().inv_cdf(confidence) * np.sqrt(
            bits * flip_prob * (1 - flip_prob)
        )
        return min(bits, int(np.ceil(bits * flip_prob + margin)))


class MultiIndex:
    """Substring hash tables over binary codes, each with roughly one bucket per code."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes, self.bits = codes, 64 * codes.shape[1]
        self._width = int(np.clip(len(codes).bit_length(), 4, 16))
        self.tables = -(-self.bits // self._width)

        buckets = self.buckets(codes).ravel()
        self._rows = np.argsort(buckets) // self.tables
        self._sizes = np.bincount(buckets, minlength=self.tables << self._width)
        self._starts = np.cumsum(self._sizes) - self._sizes

        # Precompute all (table, flip mask) probes, sorted by the smallest radius that needs each.
        table_ids, flip_masks = np.divmod(
            np.arange(self.tables << self._width), 1 << self._width
        )
        min_radii = (
            np.bitwise_count(flip_masks).astype(np.int64) * self.tables + table_ids
        )
        order = np.argsort(min_radii, kind="stable")
        self._probe_tables = table_ids[order]
        self._probe_flips = flip_masks[order]
        self._probes_before = np.searchsorted(
            min_radii[order], np.arange(self.bits + 2)
        )

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket id in each table. Ids are unique across tables."""
        bits = np.unpackbits(
            codes.view(np.uint8), axis=1, count=self.tables * self._width
        )
        powers = 1 << np.arange(self._width, dtype=np.uint16)
        substrings = bits.reshape(len(codes), self.tables, -1) @ powers
        return substrings + (np.arange(self.tables) << self._width)

    def probe(self, buckets: np.ndarray, prev_radius: int, radius: int) -> np.ndarray:
        """Return candidate rows for radii in (`prev_radius`, `radius`], including duplicates."""
        probe_range = slice(
            self._probes_before[prev_radius + 1], self._probes_before[radius + 1]
        )
        bucket_ids = (
            buckets[self._probe_tables[probe_range]] ^ self._probe_flips[probe_range]
        )
        bucket_ids = bucket_ids[self._sizes[bucket_ids] > 0]
        return self._rows[
            concat_ranges(self._starts[bucket_ids], self._sizes[bucket_ids])
        ]


class HammingBall:
    """Incremental search for indexed codes within a growing Hamming radius of one query."""

    def __init__(self, index: MultiIndex, code: np.ndarray) -> None:
        self.radius = -1
        self._index = index
        self._code = code
        self._buckets = index.buckets(code[None])[0]
        self._unmet = index.bits + 1
        self._distances = np.full(len(index.codes), self._unmet, np.int16)

    def grow(self, radius: int) -> np.ndarray:
        """Expand to `radius` (inclusive) and return the indices of the newly covered rows."""
        is_candidate = np.zeros(len(self._distances), bool)
        is_candidate[self._index.probe(self._buckets, self.radius, radius)] = True
        unseen_rows = np.flatnonzero(is_candidate & (self._distances == self._unmet))
        word_distances = np.bitwise_count(
            self._index.codes.take(unseen_rows, axis=0) ^ self._code
        )
        self._distances[unseen_rows] = sum(word_distances.T, np.int16(0))
        new_matches = np.flatnonzero(
            (self._distances > self.radius) & (self._distances <= radius)
        )
        self.radius = radius
        return new_matches
