"""Exact counts of the bytes that follow each context, in a table that grows with the corpus.

An n-gram is a context and its next byte, packed into one integer with the next byte most
significant. N-grams are always stored in full: the context hash only selects a partition, called a
page. Logits for the most frequent n-grams are broadcast, and the rest are looked up in their pages.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.tasks import (
    PAD,
    PaddedTextBuffer,
    iter_text_chunks,
    lookup_sorted_keys,
    broadcast_model,
)
from orderloom.scaling.scratch import materialize

# End each text with a byte that UTF-8 never uses, so that the probabilities of all texts sum to 1.
_END_MARKER = b"\xfe"

# The quantisation step for storing logits as bytes, and the pseudocount for each bit value.
LOGIT_UNIT, _PRIOR_COUNT = 1 / 12, 0.3

# Each order has one page per this many bytes of text, which bounds the n-grams per page.
PAGE_BYTES = 8 << 20

# A task's sort buffer size in n-grams, and the number of distinct n-grams that triggers a flush.
_SORTED_GRAMS, _HELD_GRAMS = 1 << 23, 1 << 21

# The number of log-scale frequency levels per doubling of a count.
_LEVELS_PER_DOUBLING = 8

_NGRAM_FIELDS = {"order": pa.int32(), "page": pa.int64(), "grams": pa.binary()}
LOOKUP_REQUEST_TYPE = pa.struct(_NGRAM_FIELDS)
_COUNTS_SCHEMA = pa.schema(_NGRAM_FIELDS | {"counts": pa.binary()})
_PAGE_SCHEMA = _COUNTS_SCHEMA.append(pa.field("levels", pa.list_(pa.int64())))
_LOGITS_SCHEMA = pa.schema(
    {"order": pa.int32(), "grams": pa.binary(), "logits": pa.binary()}
)
_LOOKUP_RESPONSE_SCHEMA = _LOGITS_SCHEMA.append(pa.field("block", pa.int64()))

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Distinct n-grams in ascending order, and a value for each: its count, or its eight packed logits.
NgramArrays = tuple[np.ndarray, np.ndarray]
_EMPTY_NGRAMS = np.empty(0, np.uint64), np.empty(0, np.int64)


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts in `page_count` pages per order, with broadcast logits for frequent n-grams."""

    orders: tuple[int, ...]
    page_count: int
    pages: DataFrame
    frequent: Broadcast


def build_text_buffer(
    texts: list[bytes], trailing_padding: int = 0
) -> PaddedTextBuffer:
    return PaddedTextBuffer(
        [text.lower() + _END_MARKER for text in texts], trailing_padding
    )


def _hash_keys(keys: np.ndarray, n_bits: int) -> np.ndarray:
    return (keys * _HASH_MULTIPLIER >> (64 - n_bits)).view(np.int64)


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Encode `values` as all first bytes, then all second bytes and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _decode_byte_planes(planes: bytes, dtype: type = np.uint64) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.ravel().view(dtype)


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def _sum_by_ngram(ngrams: np.ndarray, values: np.ndarray) -> NgramArrays:
    run_starts = _find_run_starts(ngrams)
    return ngrams[run_starts], np.add.reduceat(values, run_starts)


def _merge_ngrams(parts: Iterable[NgramArrays]) -> NgramArrays:
    ngrams, values = map(np.concatenate, zip(_EMPTY_NGRAMS, *parts, strict=True))
    sort_indices = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[sort_indices]
    values = values[sort_indices]
    del sort_indices
    return _sum_by_ngram(ngrams, values)


def _merge_ngram_rows(rows: Iterable, order: int, value_column: str) -> NgramArrays:
    order_rows = (row for row in rows if row["order"] == order)
    return _merge_ngrams(
        (
            _decode_byte_planes(row["grams"]),
            _decode_byte_planes(row[value_column], np.int64),
        )
        for row in order_rows
    )


def _iter_partial_counts(blocks: Iterable[np.ndarray]) -> Iterator[NgramArrays]:
    """Yield partial counts of the n-grams in `blocks`, one sort buffer at a time."""

    def sort_and_count(ngrams: np.ndarray) -> NgramArrays:
        ngrams.sort()
        run_starts = _find_run_starts(ngrams)
        return ngrams[run_starts], np.diff(run_starts, append=len(ngrams))

    buffer = np.empty(_SORTED_GRAMS, np.uint64)
    n_buffered = 0
    for block in blocks:
        if n_buffered + len(block) > len(buffer):
            yield sort_and_count(buffer[:n_buffered])
            n_buffered = 0
        buffer[n_buffered : n_buffered + len(block)] = block
        n_buffered += len(block)
    yield sort_and_count(buffer[:n_buffered])


def _distinct_ngrams(buffer: PaddedTextBuffer, order: int) -> NgramArrays:
    """Return the distinct n-grams in `buffer`, each with a count of 1."""

    def deduplicate(ngrams: np.ndarray) -> np.ndarray:
        ngrams.sort()
        return ngrams[_find_run_starts(ngrams)]

    ngrams = deduplicate(
        np.concatenate([deduplicate(block) for block in buffer.grams(order + 1)])
    )
    return ngrams, np.broadcast_to(np.int64(1), len(ngrams))


def _iter_counts_by_order(
    max_order_counts: NgramArrays, orders: Sequence[int]
) -> Iterator[tuple[int, NgramArrays]]:
    """Roll counts up to each order. Sorted n-grams with the same suffix are already adjacent."""
    ngrams, counts = max_order_counts
    yield orders[-1], max_order_counts
    for higher_order, order in pairwise(reversed(orders)):
        ngrams, counts = _sum_by_ngram(ngrams >> 8 * (higher_order - order), counts)
        yield order, (ngrams, counts)


def _partition_by_page(
    order: int, page_count: int, **columns: np.ndarray
) -> Iterator[dict]:
    """Hash-partition `columns` by the context of `grams`, yielding one row per non-empty page."""
    page_ids = (
        _hash_keys(columns["grams"] & (1 << 8 * order) - 1, 32) * page_count >> 32
    )
    sort_indices = np.argsort(
        page_ids.astype(np.min_scalar_type(page_count)), kind="stable"
    )
    for indices in np.split(sort_indices, _find_run_starts(page_ids[sort_indices]))[1:]:
        encoded = {
            name: _encode_byte_planes(values[indices])
            for name, values in columns.items()
        }
        yield {"order": order, "page": page_ids[indices[0]], **encoded}


def _levels(counts: np.ndarray) -> np.ndarray:
    return (np.log2(counts) * _LEVELS_PER_DOUBLING).astype(np.int64)


def _logits(page: NgramArrays, order: int, queries: np.ndarray) -> np.ndarray:
    """Return the logit of each of the eight observed bits in each queried n-gram's last byte.

    A logit is 0 if and only if the context and the preceding bits were never seen together.
    """

    def to_context_major(ngrams: np.ndarray) -> np.ndarray:
        return (ngrams & (1 << 8 * order) - 1) << 8 | ngrams >> 8 * order

    keys, counts = _merge_ngrams([(to_context_major(page[0]), page[1])])
    prefix_sums = np.cumulative_sum(counts, include_initial=True)
    queries, inverse = np.unique(to_context_major(queries), return_inverse=True)
    # A context's n-grams now form a contiguous range, which each bit splits in two.
    start = keys.searchsorted(queries >> 8 << 8)
    end = keys.searchsorted(queries | 255, "right")
    logits = np.empty((len(queries), 8), np.int8)
    for depth, shift in enumerate(reversed(range(8))):
        split = keys.searchsorted((queries >> shift | 1) << shift)
        n_zeros = prefix_sums[split] - prefix_sums[start]
        n_ones = prefix_sums[end] - prefix_sums[split]
        raw_logits = (
            np.log((n_ones + _PRIOR_COUNT) / (n_zeros + _PRIOR_COUNT)) / LOGIT_UNIT
        )
        quantised = np.copysign(
            np.clip(np.rint(abs(raw_logits)), n_zeros + n_ones > 0, 127), raw_logits
        )
        is_one = (queries >> shift & 1) == 1
        logits[:, depth] = np.where(is_one, quantised, -quantised)
        start = np.where(is_one, split, start)
        end = np.where(is_one, end, split)
    return logits.ravel().view(np.int64)[inverse]


def count_ngrams(
    docs: DataFrame,
    orders: Sequence[int],
    max_broadcast_ngrams: int,
    page_bytes: int = PAGE_BYTES,
) -> NgramCounts:
    """Count the n-grams in the `text` of `docs`, and broadcast up to `max_broadcast_ngrams`."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    page_count = math.ceil((total_bytes or 1) / page_bytes)

    def flush_counts(pending: NgramArrays) -> Iterator[pa.RecordBatch]:
        for order, (ngrams, counts) in _iter_counts_by_order(pending, orders):
            if rows := list(
                _partition_by_page(order, page_count, grams=ngrams, counts=counts)
            ):
                yield pa.RecordBatch.from_pylist(rows, _COUNTS_SCHEMA)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = _EMPTY_NGRAMS
        buffers = (
            build_text_buffer(texts)
            for batch in batches
            for texts in iter_text_chunks(batch["text"])
        )
        for partial in _iter_partial_counts(
            block for buffer in buffers for block in buffer.grams(orders[-1] + 1)
        ):
            pending = _merge_ngrams([pending, partial])
            if len(pending[0]) >= _HELD_GRAMS:
                yield from flush_counts(pending)
                pending = _EMPTY_NGRAMS
        yield from flush_counts(pending)

    def merge_page_counts(partials: pa.Table) -> pa.Table:
        rows = partials.to_pylist()
        ngrams, counts = _merge_ngram_rows(rows, rows[0]["order"], "counts")
        histogram = np.bincount(_levels(counts))
        page = rows[0] | {
            "grams": _encode_byte_planes(ngrams),
            "counts": _encode_byte_planes(counts),
            "levels": histogram,
        }
        return pa.Table.from_pylist([page], _PAGE_SCHEMA)

    partial_counts = docs.select("text").mapInArrow(
        count_partition, from_arrow_schema(_COUNTS_SCHEMA)
    )
    pages = partial_counts.groupBy("order", "page").applyInArrow(
        merge_page_counts, from_arrow_schema(_PAGE_SCHEMA)
    )
    pages = materialize(pages)
    frequent = broadcast_model(
        docs.sparkSession, _collect_frequent_logits(pages, orders, max_broadcast_ngrams)
    )
    return NgramCounts(tuple(orders), page_count, pages, frequent)


def _collect_frequent_logits(
    pages: DataFrame, orders: Sequence[int], max_ngrams: int
) -> dict[int, NgramArrays]:
    """Collect logits by order for the highest frequency levels that fit entirely in `max_ngrams`."""
    level_sizes = (
        pages.select(F.posexplode("levels")).groupBy("pos").sum("col").collect()
    )
    cumulative_sizes = np.cumsum(
        [size for _, size in sorted(level_sizes, reverse=True)]
    )
    min_level = np.count_nonzero(cumulative_sizes > max_ngrams)

    def compute_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            order = row["order"]
            ngrams, counts = _merge_ngram_rows([row], order, "counts")
            frequent = ngrams[_levels(counts) >= min_level]
            logits = _logits((ngrams, counts), order, frequent)
            yield pa.record_batch(
                [
                    [order],
                    [_encode_byte_planes(frequent)],
                    [_encode_byte_planes(logits)],
                ],
                _LOGITS_SCHEMA,
            )

    rows = pages.mapInArrow(compute_logits, from_arrow_schema(_LOGITS_SCHEMA)).collect()
    return {order: _merge_ngram_rows(rows, order, "logits") for order in orders}


def build_lookup_requests(
    texts: list[bytes], frequent: dict[int, NgramArrays], page_count: int
) -> list[dict]:
    """Build one `LOOKUP_REQUEST_TYPE` row per page for the n-grams of `texts` not in `frequent`."""
    orders, requests = sorted(frequent), []
    for order, (ngrams, _) in _iter_counts_by_order(
        _distinct_ngrams(build_text_buffer(texts), orders[-1]), orders
    ):
        is_frequent, _ = lookup_sorted_keys(frequent[order][0], ngrams)
        requests += _partition_by_page(order, page_count, grams=ngrams[~is_frequent])
    return requests


def lookup_logits(blocks: DataFrame, counts: NgramCounts) -> DataFrame:
    """Look up logits for the requests (`questions`) of each `block` of `size` text bytes."""

    def lookup_in_page(requests: pa.Table, page: pa.Table) -> pa.Table:
        if not (rows := requests.to_pylist()):
            return _LOOKUP_RESPONSE_SCHEMA.empty_table()
        order = rows[0]["order"]
        queries = [_decode_byte_planes(row["grams"]) for row in rows]
        ngram_counts = _merge_ngram_rows(page.to_pylist(), order, "counts")
        logits = _logits(ngram_counts, order, np.concatenate(queries))
        parts = np.split(logits, np.cumsum([len(ngrams) for ngrams in queries])[:-1])
        rows = [
            row | {"logits": _encode_byte_planes(part)}
            for row, part in zip(rows, parts, strict=True)
        ]
        return pa.Table.from_pylist(rows, _LOOKUP_RESPONSE_SCHEMA)

    # When the input exceeds the training corpus, salt requests and replicate pages to spread the load.
    total_bytes = blocks.agg(F.sum("size")).first()[0]
    n_replicas = max(1, round((total_bytes or 0) / (counts.page_count * PAGE_BYTES)))
    salt = F.pmod(F.hash("block"), F.lit(n_replicas)).alias("copy")
    requests = blocks.select("block", salt, F.inline("questions"))
    pages = counts.pages.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    group_keys = "order", "page", "copy"
    cogrouped = requests.groupBy(*group_keys).cogroup(
        pages.drop("levels").groupBy(*group_keys)
    )
    return cogrouped.applyInArrow(
        lookup_in_page, from_arrow_schema(_LOOKUP_RESPONSE_SCHEMA)
    )


class _PerfectHashIndex:
    """A perfect hash index over distinct keys. Colliding keys go to a nested overflow table."""

    def __init__(self, keys: np.ndarray, indices: np.ndarray) -> None:
        self._bits = len(keys).bit_length() + 2
        self._table = np.zeros(1 << self._bits, np.int32)
        buckets = _hash_keys(keys, self._bits)
        self._table[buckets] = indices
        self._table[buckets[self._table[buckets] != indices]] = -1
        collisions = np.flatnonzero(self._table[buckets] < 0)
        self._rest = (
            _PerfectHashIndex(self._stirred(keys[collisions]), indices[collisions])
            if len(collisions)
            else None
        )

    @staticmethod
    def _stirred(keys: np.ndarray) -> np.ndarray:
        """Rehash the keys with a bijective bit mixer."""
        return (keys ^ keys >> 32) * _HASH_MULTIPLIER

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. Unknown keys get an arbitrary index."""
        # The buckets are always in range, so use `clip` to skip NumPy's bounds check.
        indices = self._table.take(_hash_keys(keys, self._bits), mode="clip")
        if len(collisions := np.flatnonzero(indices < 0)):
            indices[collisions] = self._rest.of(self._stirred(keys[collisions]))
        return indices


class Predictions:
    """Logits for all n-grams in a text buffer, from `frequent` and the `lookup_logits` responses."""

    def __init__(
        self,
        buffer: PaddedTextBuffer,
        frequent: dict[int, NgramArrays],
        responses: list[dict],
    ) -> None:
        self.orders = sorted(frequent)
        max_order_ngrams, unit_counts = _distinct_ngrams(buffer, self.orders[-1])
        self._places = _PerfectHashIndex(
            max_order_ngrams, np.arange(len(max_order_ngrams), dtype=np.int32)
        )
        self._logits = np.empty((len(max_order_ngrams), len(self.orders)), np.int64)
        for order, (ngrams, repeats) in _iter_counts_by_order(
            (max_order_ngrams, unit_counts), self.orders
        ):
            is_frequent, indices = lookup_sorted_keys(frequent[order][0], ngrams)
            logits = np.empty(len(ngrams), np.int64)
            logits[is_frequent] = frequent[order][1][indices]
            logits[~is_frequent] = _merge_ngram_rows(responses, order, "logits")[1]
            self._logits[:, self.orders.index(order)] = np.repeat(logits, repeats)

    def of(self, windows: np.ndarray) -> np.ndarray:
        """Return eight logits per window's high byte, packed into integers of shape `[..., order]`.

        `windows` must come from the text buffer. Logits for padding bytes are 0.
        """
        flat_windows = windows.ravel()
        indices = self._places.of(flat_windows >> (56 - 8 * self.orders[-1]))
        logits = self._logits.take(indices, axis=0, mode="clip")
        logits[np.flatnonzero(flat_windows >= PAD << 56)] = 0
        return logits.reshape(*windows.shape, -1)
