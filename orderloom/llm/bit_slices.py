"""Bit-sliced Hamming-radius search over 64-bit codes, with 64 comparisons per machine word.

Codes are transposed into bit planes: plane `p` of a block holds bit `p` of its 64 codes. Comparing
a code with a block takes one XOR per plane, and a chain of carry-save half adders adds the result
to 64 counters in parallel. A block is pruned once all of its counters exceed the radius.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from orderloom.llm.tasks import concat_ranges

# Number of code-to-block comparisons held in memory at a time.
_COMPARISONS_PER_BATCH = 1 << 15
_PLANES_PER_CHECK = 8
_ALL_LANES_MASK = np.uint64(2**64 - 1)


def to_bit_planes(codes: np.ndarray) -> np.ndarray:
    """Transpose unsigned `codes` so that bit `i` of `[p, b]` is bit `p` of code `64 * b + i`."""
    padded = np.concatenate([codes, np.zeros(-len(codes) % 64, np.uint64)])
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def find_pairs_within_radius(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of indices `(i, j)` of codes within `radius`, for `starts[i] <= j < ends[i]`."""
    planes = to_bit_planes(codes)
    block_counts = np.where(starts < ends, (ends + 63) // 64 - starts // 64, 0)
    batch_starts = np.flatnonzero(
        np.diff(np.cumsum(block_counts) // _COMPARISONS_PER_BATCH, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, len(codes)]):
        queries = np.repeat(np.arange(start, end), block_counts[start:end])
        blocks = concat_ranges(starts[start:end] // 64, block_counts[start:end])
        range_masks = _lane_mask_from(starts[queries] - 64 * blocks)
        range_masks &= ~_lane_mask_from(ends[queries] - 64 * blocks)
        matches, match_masks = _filter_within_radius(
            planes, codes[queries], blocks, range_masks, radius
        )
        bits = np.unpackbits(match_masks.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        row, lane = np.nonzero(bits)
        yield queries[matches[row]], 64 * blocks[matches[row]] + lane


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    shifted = _ALL_LANES_MASK << np.clip(lane, 0, 63).astype(np.uint64)
    return np.where(lane < 64, shifted, np.uint64(0))


def _filter_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and match masks for comparisons where a lane in `masks` is within `radius`."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    width = radius.bit_length()
    bias = (1 << width) - 1 - radius
    counters = [
        np.full_like(masks, _ALL_LANES_MASK if bias >> k & 1 else 0)
        for k in range(width)
    ]
    indices = np.arange(len(blocks))
    for bit, plane in enumerate(planes):
        carry = plane[blocks] ^ -((queries >> bit) & 1)
        for k, counter_bit in enumerate(counters):
            counters[k], carry = counter_bit ^ carry, counter_bit & carry
        masks = masks & ~carry
        if bit % _PLANES_PER_CHECK == _PLANES_PER_CHECK - 1:
            active = np.flatnonzero(masks)
            indices, queries, blocks, masks, *counters = (
                values[active]
                for values in (indices, queries, blocks, masks, *counters)
            )
    return indices, masks


def find_component_roots(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each code's connected component.

    Edges are the pairs produced by `find_pairs_within_radius`.
    """
    roots = np.arange(len(codes))
    for left, right in find_pairs_within_radius(codes, starts, ends, radius):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(next_roots := roots[roots], roots):
                roots = next_roots
    return roots
