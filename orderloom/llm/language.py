"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with static counts. A byte is encoded in the longest
context it was seen in, after an escape from each longer one. Escapes follow method C, and bytes
ruled out by a longer context are excluded. The language with the shortest code length is predicted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.rows import pack_rows, sample_by_label, unpack_rows
from orderloom.llm.tasks import (
    PAD,
    PaddedTextBuffer,
    count_keys,
    lookup_sorted_keys,
    map_texts,
    broadcast_model,
)

UNDETERMINED = "und"

# Sum code lengths as integer multiples of this, so a text's total does not depend on its batch.
_BIT_RESOLUTION = 2.0**-24


@dataclass(frozen=True)
class _ContextLevel:
    """The contexts of one order. An n-gram packs a context with its next byte as the high byte."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def _extract_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64(256**order - 1)


def _build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[_ContextLevel]:
    """Build the levels from `order` down to 0, given that order's sorted n-grams and counts."""
    if order:
        suffixes, parent_indices = np.unique(ngrams >> 8, return_inverse=True)
        lower_levels = _build_context_tree(
            suffixes, np.bincount(parent_indices, counts), order - 1
        )
        backoff_probs = np.exp2(-lower_levels[0].gram_bits[parent_indices])
    else:
        lower_levels = []
        backoff_probs = np.full(len(ngrams), 1 / 256)
    contexts, context_indices = np.unique(
        _extract_context(ngrams, order), return_inverse=True
    )
    escape_counts = np.bincount(context_indices)
    totals = np.bincount(context_indices, counts) + escape_counts
    # Excluding this context's bytes renormalises the remaining probabilities in the shorter context.
    remaining_mass = 1 - np.bincount(context_indices, backoff_probs)
    escape_bits = np.log2(totals / escape_counts * remaining_mass)
    return [
        _ContextLevel(
            ngrams, np.log2(totals[context_indices] / counts), contexts, escape_bits
        ),
        *lower_levels,
    ]


def _compute_code_lengths(tree: list[_ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length of each n-gram's last byte, given the preceding bytes."""
    bits = np.zeros(len(ngrams))
    escaped = np.arange(len(ngrams))
    for depth, level in enumerate(tree):
        has_ngram, indices = lookup_sorted_keys(level.grams, ngrams)
        bits[escaped[has_ngram]] += level.gram_bits[indices]
        escaped = escaped[~has_ngram]
        ngrams = ngrams[~has_ngram]
        has_context, indices = lookup_sorted_keys(
            level.contexts, _extract_context(ngrams, len(tree) - 1 - depth)
        )
        bits[escaped[has_context]] += level.escape_bits[indices]
        ngrams = ngrams >> 8
    bits[escaped] += 8
    return bits


@dataclass(frozen=True)
class LanguageModels:
    """One context tree for each of the sorted `languages`, with contexts of up to `order` bytes."""

    order: int
    languages: list[str]
    trees: list[list[_ContextLevel]]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        buffer = PaddedTextBuffer(texts)
        bounds = np.stack([buffer.starts, buffer.starts + buffer.lengths])
        totals = np.zeros((len(texts), len(self.trees)), np.int64)
        for offset, windows in buffer.windows():
            encoded = pa.array(windows >> (56 - 8 * self.order)).dictionary_encode()
            ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            scale = (ngrams >> (8 * self.order) != PAD) / _BIT_RESOLUTION
            starts, ends = np.clip(bounds - offset, 0, len(indices))
            for language_index, tree in enumerate(self.trees):
                costs = np.rint(_compute_code_lengths(tree, ngrams) * scale).astype(
                    np.int64
                )
                prefix_sums = np.cumulative_sum(costs[indices], include_initial=True)
                totals[:, language_index] += prefix_sums[ends] - prefix_sums[starts]
        return totals * _BIT_RESOLUTION

    def identify(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Return each text's best language (first on ties) and its posterior under a uniform prior."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        bits = self.code_lengths(texts)
        posteriors = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        predictions = [
            self.languages[language_index] for language_index in bits.argmin(axis=1)
        ]
        return list(zip(predictions, posteriors.tolist(), strict=True))


def train_language_models(
    docs: DataFrame, order: int = 3, sample_bytes: int = 8 << 20
) -> LanguageModels:
    """Train one model per `lang` on `text`, with contexts of up to `order` bytes (at most 7).

    Counts come from a sample of whole texts, about `sample_bytes` in total and balanced across
    languages, which bounds the model size. Rows with no language or text are ignored, and texts
    are deduplicated within each language.
    """
    labelled = docs.select(F.col("lang").alias("label"), "doc_id", "text").where(
        "text <> ''"
    )
    sample = sample_by_label(labelled, F.octet_length("text"), sample_bytes).drop(
        "doc_id"
    )
    ngram_counts = count_keys(
        sample.distinct(), lambda texts: PaddedTextBuffer(texts).grams(order + 1)
    ).toArrow()

    languages = sorted(pc.unique(ngram_counts["label"]).to_pylist())
    trees = []
    for language in languages:
        language_counts = ngram_counts.filter(pc.equal(ngram_counts["label"], language))
        ngrams = language_counts["key"].to_numpy().view(np.uint64)
        counts = language_counts["count"].to_numpy()
        sort_indices = np.argsort(ngrams)
        trees.append(
            _build_context_tree(ngrams[sort_indices], counts[sort_indices], order)
        )
    return LanguageModels(order, languages, trees)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred` and its probability `score` to `docs`, based only on the full `text`.

    Texts that are null or contain no letters get `UNDETERMINED` with a score of 0, as do all texts
    if `models` has no languages. Returns one row per input row, replacing either column if present.
    """
    broadcast = broadcast_model(docs.sparkSession, models)
    prediction = map_texts(
        "text",
        lambda texts: broadcast.value.identify(texts),
        "name string, score double",
    )
    has_letter = F.col("row.text").rlike(r"\p{L}")
    predictions_df = pack_rows(docs, best=prediction).withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("best.name")).otherwise(UNDETERMINED),
            "score": F.when(has_letter, F.col("best.score")).otherwise(0.0),
        }
    )
    return unpack_rows(predictions_df, "lang_pred", "score")
