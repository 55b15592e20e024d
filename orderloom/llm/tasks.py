"""Helpers for running NumPy code over text in Spark tasks, in chunks of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Approximate chunk size for text processing. A longer text gets its own chunk.
CHUNK_BYTES = 2 << 20

# Padding before each text in a `PaddedTextBuffer`. The pad byte never occurs in UTF-8.
PAD, HISTORY_BYTES = 0xFF, 8
_WINDOWS_PER_BATCH = 1 << 20


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield consecutive chunks of `texts` as UTF-8 bytes, treating nulls as empty."""
    encoded = texts.cast(pa.large_binary())
    sizes = pc.binary_length(encoded).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(texts)]):
        yield [text or b"" for text in encoded[start:end].to_pylist()]
    # Workers are reused across tasks, so release Arrow's unused memory for NumPy and the JVM.
    pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str,
    func: Callable[[list[bytes]], Sequence],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of a text column in an Arrow UDF. It must return one value per row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        parts = [
            pa.array(func(chunk), arrow_type)
            for chunk in iter_text_chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not copy it into a filter and evaluate it twice.
    return map_batch.asNondeterministic()(text)


def count_keys(
    df: DataFrame, extract_keys: Callable[[list[bytes]], Iterable[np.ndarray]]
) -> DataFrame:
    """Count, per `label`, each 64-bit `key` that `extract_keys` yields from chunks of `text`."""
    df = df.select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in pc.unique(batch["label"]):
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for raw_keys in chain.from_iterable(
                    map(extract_keys, iter_text_chunks(texts))
                ):
                    keys, counts = np.unique(
                        raw_keys.view(np.int64), return_counts=True
                    )
                    labels = pa.repeat(label, len(keys))
                    yield pa.record_batch(
                        {"label": labels, "key": keys, "count": counts}
                    )

    schema = df.select("label").schema.toDDL() + ", key long, count long"
    return (
        df.mapInArrow(count, schema)
        .groupBy("label", "key")
        .agg(F.sum("count").alias("count"))
    )


def split_words(texts: list[bytes]) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for texts with no words."""
    trimmed = pa.array([text.strip() or None for text in texts], pa.binary())
    return pc.ascii_split_whitespace(trimmed.view(pa.string()))


class _SelfContainedPickle:
    """Unpickles as the wrapped value even where this package cannot be imported."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size so that each Python worker loads it once."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of each 8-byte window on the last axis as a little-endian uint64."""
    shape = (*data.shape[:-1], data.shape[-1] - 7)
    return np.ndarray(shape, "<u8", data, strides=data.strides)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def lookup_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `queries` found in the sorted `keys`, and their indices in `keys`."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, indices[found]


class PaddedTextBuffer:
    """Concatenated texts, padded so that no context window spans two texts."""

    def __init__(self, texts: list[bytes], trailing_padding: int = 0) -> None:
        pad = bytes([PAD])
        joined = (pad * HISTORY_BYTES).join([b"", *texts, pad * trailing_padding])
        self.data = np.frombuffer(joined, np.uint8)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.lengths + HISTORY_BYTES) - self.lengths

    def windows(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield batches as (first position, 8-byte windows ending at each position).

        The byte at each position is the most significant byte of its window.
        """
        windows = sliding_uint64_view(self.data)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            yield start + 7, windows[start : start + _WINDOWS_PER_BATCH].copy()

    def grams(self, length: int) -> Iterator[np.ndarray]:
        """Yield batches of the `length`-byte n-grams ending at each text byte.

        The last byte of each n-gram is the most significant.
        """
        for _, windows in self.windows():
            yield windows[windows >> 56 != PAD] >> (64 - 8 * length)
