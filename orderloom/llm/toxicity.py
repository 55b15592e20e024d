"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A text is embedded as the mean of its words' character n-gram embeddings and passed to a linear
softmax classifier. The embeddings and classifier are trained jointly. Subwords handle misspelt
insults, which share most n-grams with the learned spelling. Only discriminative n-grams get an
embedding; all others map to the zero vector, so noise in a long text does not mask a few insults.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import total
from orderloom.llm.rows import pack_rows, sample_by_label, unpack_rows
from orderloom.llm.tasks import (
    count_keys,
    map_texts,
    concat_ranges,
    broadcast_model,
    split_words,
)
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import join_lookup

THRESHOLD = 0.7
SHORTEST_GRAM, LONGEST_GRAM = 3, 6

# An n-gram gets an embedding if it is at least _MIN_LIFT times as frequent in toxic texts as in
# clean ones, and its G statistic reaches _MIN_EVIDENCE or, with few labels, half the maximum.
_MIN_LIFT, _MIN_EVIDENCE = 4, 16.0

# Number of zero vectors added to each mean, so a single n-gram cannot dominate a very short text.
_PADDING = 200

# Scale factor for training embeddings: roughly one in this many n-grams comes from an insult.
_VECTOR_SCALE = 100.0
_LEARNING_RATE = 0.05
_DECAY = 1e-5
_DAMPING = 1e-4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Subwords:
    """A batch of tokenized texts, with the hashed lowercase n-grams of each distinct word."""

    def __init__(self, texts: list[bytes]) -> None:
        word_lists = split_words(texts)
        encoded = word_lists.flatten().dictionary_encode()
        distinct_words = encoded.dictionary
        self._words = encoded.indices.to_numpy()
        self._texts = pc.list_parent_indices(word_lists).to_numpy()
        self._word_count = len(distinct_words)
        self._text_count = len(texts)
        trimmed = (
            pc.ascii_trim(distinct_words, string.punctuation)
            .cast(pa.binary())
            .to_pylist()
        )
        # The separating spaces also serve as word boundary markers.
        joined = b" ".join([b"", *trimmed, b""]).decode(errors="replace").lower()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        char_word_ids = np.cumsum(code_points == ord(" "), dtype=np.int32) - 1

        hashes, ngrams, word_ids = code_points, [], []
        for length in range(2, LONGEST_GRAM + 1):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + code_points[length - 1 :]
            if length >= SHORTEST_GRAM:
                start_word_ids = char_word_ids[: len(hashes)]
                within_word = (
                    start_word_ids == char_word_ids[length - 2 :][: len(hashes)]
                )
                ngrams.append(hashes[within_word])
                word_ids.append(start_word_ids[within_word])
        self.grams = np.concatenate(ngrams).view(np.int64)
        self._owners = np.concatenate(word_ids)

    def sums(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum `values` (aligned with `grams`) per text, or count n-grams if `values` is None."""
        word_sums = np.bincount(self._owners, values, self._word_count)
        return np.bincount(self._texts, word_sums[self._words], self._text_count)

    def bag_sizes(self) -> np.ndarray:
        return self.sums() + _PADDING

    def places_in(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the `vocabulary` index of each of `grams`, or -1 if it is out of vocabulary."""
        return pc.index_in(self.grams, pa.array(vocabulary)).fill_null(-1).to_numpy()

    def bags(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted (text index, n-gram index, count) COO arrays, skipping `indices` of -1."""
        word_ids = self._owners[indices >= 0]
        indices = indices[indices >= 0]
        indices = indices[np.argsort(word_ids, kind="stable")]
        lengths = np.bincount(word_ids, minlength=self._word_count)
        text_word_keys, word_counts = np.unique(
            self._texts << 32 | self._words, return_counts=True
        )
        words = text_word_keys & 0xFFFFFFFF
        ngram_ids = indices[
            concat_ranges((np.cumsum(lengths) - lengths)[words], lengths[words])
        ]
        text_ngram_keys = np.repeat(text_word_keys - words, lengths[words]) | ngram_ids
        unique_keys, inverse = np.unique(text_ngram_keys, return_inverse=True)
        counts = np.bincount(inverse, np.repeat(word_counts, lengths[words]))
        return unique_keys >> 32, unique_keys & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings (one row of `vectors` per `vocabulary` n-gram) and a clean/toxic softmax layer."""

    vocabulary: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        subwords = _Subwords(texts)
        # The output layer is linear, so it can be applied to each embedding before averaging.
        logits = np.append(
            self.vectors @ (self.weights[:, 1] - self.weights[:, 0]), 0.0
        )
        mean = (
            subwords.sums(logits[subwords.places_in(self.vocabulary)])
            / subwords.bag_sizes()
        )
        return np.exp(-np.logaddexp(0, self.bias[0] - self.bias[1] - mean))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 24_000,
    sample_entries: int = 4_000_000,
    vocabulary_size: int = 32_768,
    dimensions: int = 8,
    steps: int = 200,
) -> ToxicityModel:
    """Train on the `text` of `docs` whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Training samples up to `sample_rows` ids, half per label, and up to `sample_entries` sparse
    feature entries from them. Null ids and labels are ignored, an id with both labels is treated as
    toxic, and texts are deduplicated per label. If either label is missing, every text scores 0.5.
    """
    targets = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .where("toxic IN (0, 1)")
    )
    targets = materialize(targets.groupBy("doc_id").agg(F.max("toxic").alias("label")))
    sampled_targets = materialize(sample_by_label(targets, F.lit(1), sample_rows))
    labelled_docs = join_lookup(
        docs.select("doc_id", "text"), sampled_targets, "doc_id"
    )
    sample = materialize(labelled_docs.select("label", "text").distinct())
    text_counts = dict(sample.groupBy("label").count().collect())
    if len(text_counts) < 2:
        shapes = (0, dimensions), (dimensions, 2), 2
        return ToxicityModel(np.empty(0, np.int64), *map(np.zeros, shapes))
    vocabulary = _select_discriminative_ngrams(sample, text_counts, vocabulary_size)

    def featurize(chunk: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        subwords = _Subwords(chunk)
        rows, indices, counts = subwords.bags(subwords.places_in(vocabulary))
        freqs = counts / subwords.bag_sizes()[rows]
        offsets = np.searchsorted(rows, np.arange(1, len(chunk)))
        return list(
            zip(np.split(indices, offsets), np.split(freqs, offsets), strict=True)
        )

    features = map_texts("text", featurize, "places array<long>, shares array<double>")
    examples = sample.select(
        "label", F.xxhash64("text").alias("draw"), features.alias("bag")
    )
    examples = materialize(examples.select("label", "draw", "bag.*"))
    examples = sample_by_label(examples, F.size("places") + 1, sample_entries).toArrow()
    sorted_examples = examples.sort_by([("label", "ascending"), ("draw", "ascending")])
    return ToxicityModel(
        vocabulary, *_train(sorted_examples, len(vocabulary), dimensions, steps)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that `text`, taken as a whole, is toxic.

    Null or empty text scores the same as text with no vocabulary n-grams. Each input row produces
    one output row, and an existing `score` column is replaced.
    """
    return unpack_rows(pack_rows(docs, score=_build_score_column(docs, model)), "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the unmodified rows of `docs` whose toxicity score is below `threshold`."""
    return docs.where(_build_score_column(docs, model) < threshold)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return map_texts(
        "text", lambda texts: model_broadcast.value.scores(texts), "double"
    )


def _distinct_ngrams_per_text(texts: list[bytes]) -> Iterator[np.ndarray]:
    for start in range(0, len(texts), 128):
        subwords = _Subwords(texts[start : start + 128])
        encoded = pa.array(subwords.grams).dictionary_encode()
        yield encoded.dictionary.to_numpy()[
            subwords.bags(encoded.indices.to_numpy())[1]
        ]


def _select_discriminative_ngrams(
    sample: DataFrame, texts: dict[int, int], size: int
) -> np.ndarray:
    """Select up to `size` n-grams with much higher document frequency in toxic than clean texts.

    `texts` maps each label to its number of texts.
    """
    clean, toxic = (total("count", F.col("label") == label) for label in (0, 1))
    pooled_rate = (clean + toxic) / (texts[0] + texts[1])
    g_statistic = sum(
        2
        * observed
        * F.log(F.greatest(observed, F.lit(1)) / (pooled_rate * texts[label]))
        for label, observed in enumerate((clean, toxic))
    )
    has_min_lift = toxic / texts[1] >= _MIN_LIFT * clean / texts[0]
    ngrams = count_keys(sample, _distinct_ngrams_per_text).groupBy("key")
    ngrams = materialize(
        ngrams.agg(F.when(has_min_lift, g_statistic).alias("evidence")).dropna()
    )
    cutoff = min(_MIN_EVIDENCE, (ngrams.agg(F.max("evidence")).first()[0] or 0) / 2)
    top = (
        ngrams.where(F.col("evidence") >= cutoff)
        .orderBy(F.desc("evidence"), "key")
        .limit(size)
    )
    return top.toArrow()["key"].to_numpy()


def _train(
    examples: pa.Table, vocab_size: int, dimensions: int, steps: int
) -> list[np.ndarray]:
    """Fit embeddings, softmax weights and bias by minimizing cross-entropy with full-batch Adam."""
    rows = pc.list_parent_indices(examples["places"]).to_numpy()
    indices = pc.list_flatten(examples["places"]).to_numpy()
    freqs = pc.list_flatten(examples["shares"]).to_numpy() * _VECTOR_SCALE
    labels = examples["label"].to_numpy()

    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.01, (vocab_size, dimensions))
    weights = rng.normal(0, 0.5, (dimensions, 2))
    bias = np.zeros(2)
    params = [vectors, weights, bias]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    # With two classes, the softmax and its gradient depend only on the difference in logits.
    signs = np.array([-1.0, 1.0])
    for step in range(1, steps + 1):
        logits = np.bincount(
            rows, freqs * (vectors @ weights @ signs)[indices], len(labels)
        )
        errors = (np.exp(-np.logaddexp(0, -logits - bias @ signs)) - labels) / len(
            labels
        )
        d_ngram = np.outer(
            np.bincount(indices, freqs * errors[rows], vocab_size), signs
        )
        grads = [
            d_ngram @ weights.T + _DECAY * vectors,
            vectors.T @ d_ngram,
            errors.sum() * signs,
        ]
        for param, grad, m, v in zip(
            params, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            denom = np.sqrt(v / (1 - 0.999**step)) + _DAMPING
            param -= _LEARNING_RATE * m / (1 - 0.9**step) / denom
    return [vectors * _VECTOR_SCALE, weights, bias]
