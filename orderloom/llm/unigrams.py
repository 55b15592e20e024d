"""An exact word unigram model with add-one smoothing, the baseline for stronger language models.

Texts are split on ASCII whitespace, with A to Z lowercased and one end-of-text token per text.
The vocabulary stays in a DataFrame. Only frequent words are broadcast; rare words use a join.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.rows import pack_rows, unpack_rows
from orderloom.llm.tasks import (
    iter_text_chunks,
    map_texts,
    broadcast_model,
    split_words,
)
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import join_lookup

# Only short words with a relative frequency above 1 / FREQUENT_WORDS are broadcast, so the
# broadcast holds fewer than FREQUENT_WORDS entries.
FREQUENT_WORDS, _FREQUENT_WORD_BYTES = 1 << 21, 32

_CHUNK_BYTES = 4 << 20
_LOG_RESOLUTION = 2.0**-36
_LOOKUP_SCHEMA = "words long, known long, log_counts double, rare array<string>"


@dataclass(frozen=True)
class UnigramCounts:
    """The `count` of each `word`, plus the end-of-text, total and distinct token counts."""

    words: DataFrame
    ends: int
    tokens: int
    distinct: int


def count_unigrams(docs: DataFrame) -> UnigramCounts:
    """Count the tokens in the `text` column. A null text contributes only its end-of-text token."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The empty string represents the end-of-text token.
            yield pa.record_batch({"word": [""], "count": [len(batch)]})
            words = (
                _words(texts).flatten() for texts in iter_text_chunks(batch["text"])
            )
            counts = pc.value_counts(pa.chunked_array(words, pa.string()))
            yield pa.record_batch(counts.flatten(), ["word", "count"])

    # Batches are pre-aggregated, so repartition first to skip Spark's map-side aggregation.
    batch_counts = (
        docs.select("text")
        .mapInArrow(count_words, "word string, count long")
        .repartition("word")
    )
    word_counts = materialize(
        batch_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    end_token_count = F.sum(F.when(F.col("word") == "", F.col("count")))
    totals = word_counts.agg(end_token_count, F.sum("count"), F.count("*")).first()
    return UnigramCounts(word_counts, *(total or 0 for total in totals))


def build_word_lookup(
    counts: UnigramCounts, max_frequent_words: int = FREQUENT_WORDS
) -> tuple[Callable[[list[bytes]], pa.StructArray], str]:
    """Broadcast the frequent words; return a lookup function for text chunks and its schema."""
    frequent_words = counts.words.where(_is_frequent(counts, max_frequent_words))
    broadcast_vocab = broadcast_model(
        frequent_words.sparkSession, frequent_words.toArrow()
    )
    return (
        lambda texts: _lookup_frequent_words(texts, broadcast_vocab.value),
        _LOOKUP_SCHEMA,
    )


def score_unigrams(
    docs: DataFrame,
    counts: UnigramCounts,
    max_frequent_words: int = FREQUENT_WORDS,
    looked_up: str | None = None,
) -> DataFrame:
    """Replace `text` in `docs` with `n_tokens`, `n_known` and the log10 probability `base_score`.

    A token seen `c` times has probability (c + 1) / (tokens + distinct + 1). Null text is treated
    as empty, each input row yields one output row, and existing columns with those three names are
    overwritten. To reuse an earlier pass of the same `build_word_lookup`, set `looked_up` to the
    column holding its results. That column is dropped from the output.
    """
    is_frequent = _is_frequent(counts, max_frequent_words)
    row = F.col("row")
    if looked_up:
        lookup = F.col(looked_up)
        row = row.dropFields(looked_up)
    else:
        lookup = map_texts(
            "text", *build_word_lookup(counts, max_frequent_words), _CHUNK_BYTES
        )
    rows = pack_rows(docs, found=lookup, id=F.monotonically_increasing_id())
    without_text = row.withField("text", F.lit("")).alias("row")
    # Materialize so the generated ids stay stable if tasks are rerun later.
    rows = materialize(rows.select(without_text, "found.*", "id"))

    rare_words = rows.select("id", F.explode("rare").alias("word"))
    # Use fixed-point integers so the sum does not depend on row order.
    scaled_log_count = F.rint(F.log10(F.col("count") + 1) / _LOG_RESOLUTION).cast(
        "long"
    )
    rare_sums = (
        join_lookup(rare_words, counts.words.where(~is_frequent), "word")
        .groupBy("id")
        .agg(
            F.count("*").alias("rare_known"),
            (F.sum(scaled_log_count) * _LOG_RESOLUTION).alias("rare_logs"),
        )
    )
    joined = (
        rows.drop("rare")
        .join(rare_sums, "id", "left")
        .fillna(0, ["rare_known", "rare_logs"])
    )
    n_tokens = F.col("words") + 1
    log_counts = F.col("log_counts") + F.col("rare_logs") + math.log10(counts.ends + 1)
    scores = {
        "n_tokens": n_tokens,
        "n_known": F.col("known") + F.col("rare_known") + min(counts.ends, 1),
        "base_score": log_counts
        - n_tokens * math.log10(counts.tokens + counts.distinct + 1),
    }
    return unpack_rows(joined.withColumns(scores), *scores).drop("text")


def _is_frequent(counts: UnigramCounts, max_frequent_words: int) -> Column:
    return (F.col("count") > counts.tokens / max_frequent_words) & (
        F.octet_length("word") <= _FREQUENT_WORD_BYTES
    )


def _words(texts: list[bytes]) -> pa.ListArray:
    return split_words([text.lower() for text in texts])


def _lookup_frequent_words(texts: list[bytes], vocab: pa.Table) -> pa.StructArray:
    """Return each text's word count, its totals over the frequent words, and its unmatched words."""
    word_lists = _words(texts)
    words = word_lists.flatten()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    vocab_indices = pc.index_in(words, vocab["word"]).fill_null(len(vocab)).to_numpy()
    log_counts = np.append(np.log10(vocab["count"].to_numpy() + 1), 0)
    rare_indices = np.flatnonzero(vocab_indices == len(vocab))

    n_words = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    n_rare = np.bincount(text_indices[rare_indices], minlength=len(texts))
    offsets = np.cumulative_sum(n_rare, dtype=np.int32, include_initial=True)
    columns = {
        "words": n_words,
        "known": n_words - n_rare,
        "log_counts": np.bincount(
            text_indices, log_counts[vocab_indices], len(texts)
        ).astype(np.float64),
        "rare": pa.ListArray.from_arrays(offsets, words.take(rare_indices)),
    }
    return pa.record_batch(columns).to_struct_array()
