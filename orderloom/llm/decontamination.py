"""Find and remove passages that training documents share with a benchmark.

A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
The benchmark's windows of consecutive words are broadcast as a hash set. Each task hashes all
windows of its documents, and verifies the few hash matches against the benchmark word for word.
"""

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.rows import pack_rows, unpack_rows
from orderloom.llm.tasks import (
    sliding_uint64_view,
    lookup_sorted_keys,
    map_texts,
    broadcast_model,
)
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import join_lookup

WINDOW_WORDS = 10

# Bytes of benchmark text per hash index. The index takes about ten times as much memory.
INDEX_BYTES = 16 << 20

_OVERLAP_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)


class _TokenizedTexts:
    """The normalised words of a batch of texts. Text `t` starts at word index `firsts[t]`."""

    def __init__(self, texts: list[bytes]) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALISATION_TABLE)
        is_word_byte = np.frombuffer(self.data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.firsts = np.searchsorted(
            self.starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
        )

    def window_hashes(self, lengths: Iterable[int]) -> Iterable[tuple[int, np.ndarray]]:
        """Yield each of the ascending `lengths` with the hashes of all word windows of that length."""
        # A word is hashed by its length and its first and last eight bytes.
        sizes = self.ends - self.starts
        byte_windows = sliding_uint64_view(np.frombuffer(self.data, np.uint8))
        word_hashes = byte_windows[self.starts] << (
            64 - 8 * np.minimum(sizes, 8)
        ).astype(np.uint64)
        long_words = np.flatnonzero(sizes > 8)
        word_hashes[long_words] += byte_windows[
            self.ends[long_words] - 8
        ] * _HASH_MULTIPLIER + sizes[long_words].astype(np.uint64)
        word_hashes = (word_hashes ^ (word_hashes >> 32)) * _HASH_MULTIPLIER
        word_hashes ^= word_hashes >> 29

        hashes, width = word_hashes, 1
        for length in lengths:
            for width in range(width + 1, length + 1):
                hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[width - 1 :]
            yield length, hashes

    def passage(self, start: int, length: int) -> list[bytes]:
        return self.data[self.starts[start] : self.ends[start + length - 1]].split()

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, word_indices, "right") - 1


class _WindowIndex:
    """An index of benchmark windows: a bitmap prefilter, sorted hashes, and the source words."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], window_words: int
    ) -> None:
        self._item_ids = item_ids
        self._words = _TokenizedTexts(texts)
        word_counts = np.diff(self._words.firsts)
        # The length of the window starting at each word, and whether it ends within the same item.
        lengths = np.repeat(np.minimum(word_counts, window_words), word_counts)
        in_bounds = np.arange(len(lengths)) + lengths <= np.repeat(
            self._words.firsts[1:], word_counts
        )

        self._shift = np.uint64(64 - (16 * int(in_bounds.sum()) + 1).bit_length())
        self._filter = np.zeros(1 << (64 - int(self._shift)), bool)
        self._by_length = {}
        for length, hashes in self._words.window_hashes(np.unique(lengths).tolist()):
            starts = np.flatnonzero(in_bounds & (lengths == length))
            starts = starts[np.argsort(hashes[starts])]
            self._by_length[length] = hashes[starts], starts
            self._filter[hashes[starts] >> self._shift] = True

    def scan(self, texts: list[bytes]) -> list[tuple[int, list[int], list[str]]]:
        """Return the word count, matched word positions and matched item IDs for each text."""
        words = _TokenizedTexts(texts)
        hit_words = defaultdict(set)
        item_ids = defaultdict(set)
        for length, hashes in words.window_hashes(self._by_length):
            candidates = np.flatnonzero(
                self._filter[(hashes >> self._shift).view(np.int64)]
            )
            candidates = candidates[
                lookup_sorted_keys(self._by_length[length][0], hashes[candidates])[0]
            ]
            candidates = candidates[
                words.owners(candidates) == words.owners(candidates + length - 1)
            ]
            for start, text_index in zip(
                candidates.tolist(), words.owners(candidates).tolist(), strict=True
            ):
                if matched_ids := self._items_with(
                    words.passage(start, length), hashes[start]
                ):
                    position = start - int(words.firsts[text_index])
                    hit_words[text_index].update(range(position, position + length))
                    item_ids[text_index].update(
                        item_id for item_id in matched_ids if item_id is not None
                    )
        return [
            (
                n_words,
                sorted(hit_words.get(text_index, ())),
                sorted(item_ids.get(text_index, ())),
            )
            for text_index, n_words in enumerate(np.diff(words.firsts).tolist())
        ]

    def _items_with(
        self, passage: list[bytes], passage_hash: np.uint64
    ) -> list[str | None]:
        hashes, starts = self._by_length[len(passage)]
        candidates = starts[
            hashes.searchsorted(passage_hash) : hashes.searchsorted(
                passage_hash, "right"
            )
        ]
        matches = [
            start
            for start in candidates
            if self._words.passage(start, len(passage)) == passage
        ]
        return [
            self._item_ids[item_index] for item_index in self._words.owners(matches)
        ]


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Annotate `docs` with the overlap between their `text` and `benchmark` (`item_id`, `text`).

    Adds or replaces `n_words`, `hit_words` (zero-based positions of the words in any matching
    window) and `item_ids` (the items with a matching window, as sorted strings).
    An item shorter than `window_words` words is a single window. Null and empty texts have no
    words, in either input. Items with the same ID count as one, and an item with a null ID produces
    hits but is not listed. Returns one row per input row, including duplicates.
    """
    overlap_df = _compute_overlap(docs, benchmark, window_words, index_bytes).select(
        "row", "overlap.*"
    )
    return unpack_rows(overlap_df, "n_words", "hit_words", "item_ids")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_overlap` finds no match."""
    overlap_df = _compute_overlap(docs, benchmark, window_words, index_bytes)
    return unpack_rows(overlap_df.where(F.size("overlap.hit_words") == 0))


def remove_contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Remove each run of matched words from `text`, preserving everything else, including nulls."""

    @F.arrow_udf("string")
    def remove_matches(texts: pa.Array, hits: pa.Array) -> pa.Array:
        pairs = zip(
            texts.cast(pa.large_binary()).to_pylist(), hits.to_pylist(), strict=True
        )
        return pa.array(
            [
                text and _remove_matched_words(text, positions)
                for text, positions in pairs
            ],
            pa.string(),
        )

    text = F.col("row.text")
    hit_words = F.col("overlap.hit_words")
    cleaned = F.coalesce(
        remove_matches(F.when(F.size(hit_words) > 0, text), hit_words), text
    )
    overlap_df = _compute_overlap(docs, benchmark, window_words, index_bytes)
    return unpack_rows(
        overlap_df.withColumn("row", F.col("row").withField("text", cleaned))
    )


def _remove_matched_words(text: bytes, hit_words: list[int]) -> bytes:
    words = _TokenizedTexts([text])
    hits = np.array(hit_words)
    gaps = np.flatnonzero(np.diff(hits) > 1)
    # Word offsets include the leading space added during tokenisation.
    starts = words.starts[hits[np.r_[0, gaps + 1]]] - 1
    ends = words.ends[hits[np.r_[gaps, -1]]] - 1
    return b"".join(
        text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)
    )


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, index_bytes: int
) -> DataFrame:
    """Return the packed `docs` with an `overlap` column.

    A benchmark larger than `index_bytes` is broadcast one shard at a time. Each shard requires a
    pass over the documents, and the hits from all shards are joined back on the text digest.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    items = items.dropna(subset="text")
    total_bytes = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    if total_bytes <= index_bytes:
        return pack_rows(docs, overlap=_build_overlap_column(items, window_words))

    n_shards = -(-total_bytes // index_bytes)
    digest = F.sha2("text", 256)
    hit_dfs = []
    for shard in range(n_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        overlap_df = docs.select(
            digest.alias("digest"),
            _build_overlap_column(shard_items, window_words).alias("it"),
        )
        hit_dfs.append(
            materialize(
                overlap_df.select("digest", "it.*").where(F.size("hit_words") > 0)
            )
        )
    array_columns = ("hit_words", "item_ids")
    merged = [
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(name))))
        for name in array_columns
    ]
    overlap = F.struct(F.max("n_words"), *merged).cast(f"struct<{_OVERLAP_SCHEMA}>")
    overlap_by_digest = (
        reduce(DataFrame.union, hit_dfs).groupBy("digest").agg(overlap.alias("overlap"))
    )
    packed = pack_rows(
        docs, digest=digest, clean=_build_overlap_column(items.limit(0), window_words)
    )
    joined = join_lookup(packed, materialize(overlap_by_digest), "digest", "left")
    return joined.select("row", F.coalesce("overlap", "clean").alias("overlap"))


def _build_overlap_column(items: DataFrame, window_words: int) -> Column:
    item_ids, texts = (
        column.to_pylist() for column in items.distinct().toArrow().columns
    )
    broadcast_index = broadcast_model(
        items.sparkSession, _WindowIndex(item_ids, texts, window_words)
    )
    return map_texts(
        "text", lambda chunk: broadcast_index.value.scan(chunk), _OVERLAP_SCHEMA
    )
