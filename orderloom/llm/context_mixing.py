"""A byte-level language model that mixes bit predictors online (Mahoney, 2005).

Each predictor estimates the next bit from its context: the last few bytes and the preceding bits
of the current byte. Its counts come from all training texts, and `grams` stores them without hash
collisions. During scoring, the predictors' logits are combined with a weight set selected by the
number of predictors that have seen their context. An adaptive map then calibrates the sum based on
its confidence. The weights and map are updated after each segment is scored, and are reset for each
text. A score is therefore a true code length, and does not depend on how texts are partitioned.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DataType, StructType

from orderloom.llm.grams import (
    LOGIT_UNIT,
    PAGE_BYTES,
    LOOKUP_REQUEST_TYPE,
    NgramCounts,
    Predictions,
    lookup_logits,
    count_ngrams,
    build_lookup_requests,
    build_text_buffer,
)
from orderloom.llm.rows import pack_rows, create_small_df, unpack_rows
from orderloom.llm.tasks import PaddedTextBuffer, iter_text_chunks, sliding_uint64_view
from orderloom.scaling.scratch import materialize

CONTEXT_ORDERS = (1, 2, 3, 4, 6)

# The number of bytes between mixer updates, and the number of texts per vectorised batch.
STEP_BYTES, _LANES = 256, 32

# Looking up several steps at once keeps the frequent n-grams in the CPU cache.
_PREFETCH_STEPS = 8

# Large chunks allow texts of similar length to be batched together.
_CHUNK_BYTES = 8 << 20

# A block holds a chunk's compressed rows, its total text size and its page lookup requests.
_BLOCK_SCHEMA = pa.schema(
    {
        "rows": pa.binary(),
        "size": pa.int64(),
        "questions": pa.list_(LOOKUP_REQUEST_TYPE),
    }
)

# A broadcast n-gram and its logits take 16 bytes, so a 64-byte slot holds this many.
_GRAMS_PER_SLOT = 4

# The adaptive map has one correction per integer logit magnitude below this size. The matrix expands
# them to the signed levels, so that opposite logits get opposite corrections.
_MAP_SIZE = 12
_LEVELS = np.arange(1 - 2 * _MAP_SIZE, 2 * _MAP_SIZE)
_SYMMETRY_MATRIX = np.float32(
    np.sign(_LEVELS) * (abs(_LEVELS) // 2 == np.arange(_MAP_SIZE)[:, None])
)

_WEIGHT_RATE = 0.1
_MAP_RATE = 0.1
_FIRST_SQUARE = 100.0


class _AdaGradOptimizer:
    """Per-text parameters updated with AdaGrad, which bounds the effect of outlier segments."""

    def __init__(self, start: np.ndarray, n_texts: int, learning_rate: float) -> None:
        self.values = np.repeat(start[None].astype(np.float32), n_texts, axis=0)
        self._squares = np.full_like(self.values, _FIRST_SQUARE)
        self._rate = learning_rate

    def climb(self, gradient: np.ndarray) -> None:
        n_active = len(gradient)
        self._squares[:n_active] += gradient**2
        self.values[:n_active] += (
            self._rate * gradient / np.sqrt(self._squares[:n_active])
        )


class _GatedInputs:
    """Logits `[text, predictor, bit]`, for use with weights `[text, gate, predictor]`.

    Usually all predictors have seen their context, which selects the last gate. That case is a
    single matrix product, and the remaining bits are gathered and handled separately.
    """

    def __init__(self, quantised_logits: np.ndarray) -> None:
        self._logits = quantised_logits.astype(np.float32)
        n_predictors, n_bits = quantised_logits.shape[1:]
        n_active = (quantised_logits != 0).view(np.int8).sum(axis=1, dtype=np.int8)
        self._picked = np.flatnonzero((n_active > 0) & (n_active < n_predictors))
        text_indices = self._picked // n_bits
        predictor_indices = np.arange(n_predictors)[:, None]
        gates = text_indices * n_predictors + n_active.take(self._picked) - 1
        self._picked_weights = gates * n_predictors + predictor_indices
        base_offsets = self._picked + text_indices * (n_predictors - 1) * n_bits
        self._picked_logits = self._logits.take(
            base_offsets + predictor_indices * n_bits
        )

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        weights = weights * LOGIT_UNIT
        sums = (weights[:, -1:] @ self._logits)[:, 0]
        sums.put(
            self._picked,
            (weights.take(self._picked_weights) * self._picked_logits).sum(0),
        )
        return sums

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        n_texts, n_predictors, _ = self._logits.shape
        gradient = np.zeros((n_texts, n_predictors, n_predictors), np.float32)
        contributions = self._picked_logits * errors.take(self._picked)
        np.add.at(gradient.ravel(), self._picked_weights.ravel(), contributions.ravel())
        gradient[:, -1] = (self._logits @ errors[..., None])[..., 0] - gradient.sum(
            axis=1
        )
        return gradient * LOGIT_UNIT


class _Mixer:
    """The gated weights and adaptive maps for a batch of texts."""

    def __init__(self, n_texts: int, n_predictors: int) -> None:
        # Initially the longest seen context has the largest weight, halved for each shorter one.
        distance_to_longest = np.subtract.outer(
            np.arange(n_predictors), np.arange(n_predictors)
        )
        self._weights = _AdaGradOptimizer(
            np.tril(0.5 ** (distance_to_longest + 1)), n_texts, _WEIGHT_RATE
        )
        self._map = _AdaGradOptimizer(np.zeros(_MAP_SIZE), n_texts, _MAP_RATE)
        self._zeros = (np.arange(n_texts)[:, None] * len(_LEVELS) - _LEVELS[0]).astype(
            np.float32
        )

    def read(self, quantised_logits: np.ndarray) -> np.ndarray:
        """Score each segment in bits from logits `[text, predictor, bit]`, and update the mixer."""
        n_texts = len(quantised_logits)
        inputs = _GatedInputs(quantised_logits)
        mixed_logits = inputs.weighted(self._weights.values[:n_texts])
        levels = self._levels(mixed_logits)
        neg_logits = (self._map.values[:n_texts] @ -_SYMMETRY_MATRIX).take(
            levels, mode="clip"
        )
        neg_logits -= mixed_logits

        # Operate in place so that the arrays stay in the CPU cache.
        inverse_probs = np.exp(neg_logits.clip(-16, 16, out=neg_logits), out=neg_logits)
        inverse_probs += 1
        errors = np.subtract(
            1, np.reciprocal(inverse_probs, out=mixed_logits), out=mixed_logits
        )

        self._weights.climb(inputs.gradient(errors))
        level_gradient = np.zeros(n_texts * len(_LEVELS), np.float32)
        np.add.at(level_gradient, levels.ravel(), errors.ravel())
        self._map.climb(
            np.einsum(
                "tl,ml->tm", level_gradient.reshape(n_texts, -1), _SYMMETRY_MATRIX
            )
        )
        # Take one logarithm per four bits, since a product of four values cannot overflow.
        products = inverse_probs.reshape(n_texts, 4, -1).prod(axis=1)
        return np.log(products).sum(axis=1) / np.log(2)

    def _levels(self, logits: np.ndarray) -> np.ndarray:
        """Return each logit's index in its text's map. Floor plus ceiling encodes sign and size."""
        clipped = logits.clip(0.5 - _MAP_SIZE, _MAP_SIZE - 0.5)
        levels = np.floor(clipped)
        levels += np.ceil(clipped, out=clipped)
        levels += self._zeros[: len(logits)]
        return levels.astype(np.intp)


def _compute_code_lengths(
    buffer: PaddedTextBuffer, predictions: Predictions
) -> np.ndarray:
    bits = np.zeros(len(buffer.lengths))
    longest_first = np.argsort(-buffer.lengths)
    for batch_start in range(0, len(bits), _LANES):
        indices = longest_first[batch_start : batch_start + _LANES]
        mixer = _Mixer(len(indices), len(predictions.orders))
        for logits in _iter_step_logits(
            predictions, buffer.data, buffer.starts[indices], buffer.lengths[indices]
        ):
            bits[indices[: len(logits)]] += mixer.read(logits)
    # Subtract the padding cost. Its logits are 0, so each bit costs one bit and has no gradient.
    return bits - 8 * (-buffer.lengths % STEP_BYTES)


def _iter_step_logits(
    predictions: Predictions, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each step's logits `[text, predictor, bit]` for the texts that have not ended."""
    segments = sliding_window_view(data, 7 + STEP_BYTES)
    prefetch_bytes = _PREFETCH_STEPS * STEP_BYTES
    for base in range(0, lengths[0], prefetch_bytes):
        offsets = np.arange(base, min(base + prefetch_bytes, lengths[0]), STEP_BYTES)[
            :, None
        ]
        is_active = offsets < lengths
        windows = sliding_uint64_view(
            segments[(starts + offsets - 7)[is_active]]
        ).copy()
        logits = np.ascontiguousarray(predictions.of(windows).transpose(0, 2, 1))
        remaining_bytes = (lengths - offsets)[is_active]
        is_partial = remaining_bytes < STEP_BYTES
        logits[is_partial] *= (
            np.arange(STEP_BYTES) < remaining_bytes[is_partial, None, None]
        )
        yield from np.split(logits.view(np.int8), np.cumsum(is_active.sum(axis=1))[:-1])


def _serialize_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class ContextModel:
    """A trained model holding the n-gram counts for all contexts in the training texts."""

    counts: NgramCounts

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return code lengths in bits for a few texts, including end markers. Runs Spark jobs."""
        docs = create_small_df(
            self.counts.pages.sparkSession, enumerate(texts), "id long, text binary"
        )
        scored = score_texts(docs, self).select("id", "bits").collect()
        return np.array([bits for _, bits in sorted(scored)])


def train_context_model(
    docs: DataFrame,
    orders: Sequence[int] = CONTEXT_ORDERS,
    slot_bits: int = 19,
    page_bytes: int = PAGE_BYTES,
) -> ContextModel:
    """Count the bytes that follow each context in the ASCII-lowercased `text` of `docs`.

    `orders` are ascending context lengths of up to 7 bytes. Each order has one page of counts per
    `page_bytes` of text, and the most frequent n-grams are also broadcast, in up to 2 ** `slot_bits`
    slots of 64 bytes. Neither setting affects scores. Null texts are treated as empty. With no
    training text, each byte costs 8 bits.
    """
    return ContextModel(
        count_ngrams(docs, orders, _GRAMS_PER_SLOT << slot_bits, page_bytes)
    )


def score_texts(
    docs: DataFrame, model: ContextModel, **extra_columns: tuple[Callable, str]
) -> DataFrame:
    """Add the code length of each whole, lowercased `text` to `docs` as `bits` and `bits_per_byte`.

    The end marker counts as one extra byte, and is the only byte of a null or empty text.
    `extra_columns`, each a function and a result type as for `map_texts`, are computed in the same
    pass, and so by the same Python worker. Existing columns with the same names are replaced.
    """
    frequent = model.counts.frequent
    page_count = model.counts.page_count
    added_schema = StructType.fromDDL("bits double, bits_per_byte double")
    for name, (_, result_type) in extra_columns.items():
        added_schema.add(name, DataType.fromDDL(result_type))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                payload = _serialize_rows(batch.slice(offset, len(texts)))
                requests = build_lookup_requests(texts, frequent.value, page_count)
                yield pa.record_batch(
                    [[payload], [sum(map(len, texts))], [requests]], _BLOCK_SCHEMA
                )
                offset += len(texts)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        table = pa.ipc.open_stream(block["rows"][0].as_py(), options=options).read_all()
        texts = [text for chunk in iter_text_chunks(table["text"]) for text in chunk]
        buffer = build_text_buffer(texts, STEP_BYTES)
        bits = _compute_code_lengths(
            buffer, Predictions(buffer, frequent.value, responses.to_pylist())
        )
        results = (
            bits,
            bits / buffer.lengths,
            *(function(texts) for function, _ in extra_columns.values()),
        )
        for field, values in zip(to_arrow_schema(added_schema), results, strict=True):
            table = table.append_column(field, pa.array(values, field.type))
        return table

    packed = pack_rows(docs, text=F.col("text"))
    packed = packed.withColumn("row", F.col("row").withField("text", F.lit("")))
    blocks = packed.mapInArrow(build_blocks, from_arrow_schema(_BLOCK_SCHEMA))
    # Materialise the blocks so that their IDs stay stable if tasks are rerun.
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    responses_by_block = lookup_logits(blocks, model.counts).groupBy("block")
    cogrouped = (
        blocks.select("block", "rows").groupBy("block").cogroup(responses_by_block)
    )
    scored = cogrouped.applyInArrow(
        score_block, StructType(packed.schema.fields + added_schema.fields)
    )
    scored = scored.withColumn("row", F.col("row").withField("text", F.col("text")))
    return unpack_rows(scored, *added_schema.names)
