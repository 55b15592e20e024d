"""Test the context mixing and unigram models against bit-by-bit and word-by-word references."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderloom.llm import context_mixing, queries, unigrams
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    prose,
    read_rows,
)

pytestmark = pytest.mark.side_by_side


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def reference_unigram_stats(text, counts):
    doc_tokens = tokens(text)
    denominator = counts.total() + len(counts) + 1
    score = math.fsum(
        math.log10((counts[token] + 1) / denominator) for token in doc_tokens
    )
    return len(doc_tokens), sum(token in counts for token in doc_tokens), score


def iter_bit_contexts(text, orders):
    """Yield (byte position, context per order, bit) for each bit of `text` and its end marker."""
    data = b"\xff" * 8 + text.encode().lower() + b"\xfe"
    for pos in range(8, len(data)):
        for depth in range(8):
            bit_prefix = depth, data[pos] >> (8 - depth)
            contexts = [(data[pos - order : pos], bit_prefix) for order in orders]
            yield pos - 8, contexts, data[pos] >> (7 - depth) & 1


def reference_code_length(text, counts, orders):
    n_orders = len(orders)
    weights = np.array(
        [
            [0.5 ** (g - k + 1) * (k <= g) for k in range(n_orders)]
            for g in range(n_orders)
        ]
    )
    adagrad_states = [
        (initial, np.full_like(initial, 100), 0 * initial)
        for initial in (weights, np.zeros(12))
    ]
    (_, _, weight_grads), (corrections, _, correction_grads) = adagrad_states
    total_bits, block_index = 0.0, 0
    for pos, contexts, bit in iter_bit_contexts(text, orders):
        if pos // 256 > block_index:
            block_index += 1
            for params, sum_sq_grads, grads in adagrad_states:
                sum_sq_grads += grads**2
                params += 0.1 * grads / np.sqrt(sum_sq_grads)
                grads[:] = 0
        logits = np.zeros(n_orders)
        for k, (zeros, ones) in enumerate(
            counts.get(context, (0, 0)) for context in contexts
        ):
            scaled_logit = 12 * math.log((ones + 0.3) / (zeros + 0.3))
            quantized = min(max(round(abs(scaled_logit)), zeros + ones > 0), 127)
            logits[k] = math.copysign(quantized, scaled_logit) / 12
        gate = np.count_nonzero(logits) - 1
        mixed_logit = weights[gate] @ logits
        bucket = min(int(abs(mixed_logit)), 11)
        prob_one = 1 / (
            1 + math.exp(-mixed_logit - np.sign(mixed_logit) * corrections[bucket])
        )
        total_bits -= math.log2(prob_one if bit else 1 - prob_one)
        weight_grads[gate] += (bit - prob_one) * logits
        correction_grads[bucket] += (bit - prob_one) * np.sign(mixed_logit)
    return total_bits


def test_code_lengths_match_causal_reference_coder(spark):
    orders = (1, 2, 4)
    train_texts = [prose(n, 60) for n in range(4)]
    counts = defaultdict(lambda: [0, 0])
    for _, contexts, bit in (
        entry for text in train_texts for entry in iter_bit_contexts(text, orders)
    ):
        for context in contexts:
            counts[context][bit] += 1
    model = context_mixing.train_context_model(
        make_docs_df(spark, list(enumerate(train_texts))), orders
    )

    texts = ["", "É", train_texts[0].upper(), prose(9, 150), "z" * 255, "ta " * 200]
    expected = [reference_code_length(text, counts, orders) for text in texts]
    batch_lengths = model.code_lengths([text.encode() for text in texts])
    np.testing.assert_allclose(batch_lengths, expected, rtol=5e-3)
    assert [model.code_lengths([text.encode()])[0] for text in texts] == list(
        batch_lengths
    )


@pytest.mark.parametrize(
    ("orders", "sizes"),
    [
        (context_mixing.CONTEXT_ORDERS, {"slot_bits": 8}),
        ((0, 3, 7), {"slot_bits": 0, "page_bytes": 500}),
    ],
)
def test_context_counts_stay_exact_when_broadcast_table_overflows(
    strained, orders, sizes
):
    train_texts = [prose(n, 100) + " é" for n in range(8)]
    counts = defaultdict(lambda: [0, 0])
    for _, contexts, bit in (
        entry for text in train_texts for entry in iter_bit_contexts(text, orders)
    ):
        for context in contexts:
            counts[context][bit] += 1
    texts = ["", train_texts[0], prose(9, 150), "wholly unseen: 日本語 0123456789"]

    def train_and_score(**sizes):
        train_df, test_df = (
            make_docs_df(strained, list(enumerate(corpus)))
            for corpus in (train_texts, texts)
        )
        model = context_mixing.train_context_model(train_df, orders, **sizes)
        scored_df = context_mixing.score_texts(test_df, model).select("doc_id", "bits")
        return [bits for _, bits in sorted(collect_rows(scored_df))]

    overflow_lengths = train_and_score(**sizes)
    expected = [reference_code_length(text, counts, orders) for text in texts]
    np.testing.assert_allclose(overflow_lengths, expected, rtol=1e-4)
    assert overflow_lengths == train_and_score()


def test_edge_cases_are_scored_in_full_and_noise_costs_more_bits_than_prose(strained):
    noise = "".join(random.Random(0).choices("aeiklmnorstu ", k=2000))
    rows = [*make_edge_case_rows(), (1001, prose(1001, 400)), (1002, noise)]
    docs = make_docs_df(strained, rows)
    model = context_mixing.train_context_model(
        docs.where("doc_id < 1000"), slot_bits=16
    )
    scored_df = context_mixing.score_texts(docs, model)
    actual = collect_rows(scored_df.select("doc_id", "text", "bits", "bits_per_byte"))
    assert_same_rows([row[:2] for row in actual], rows)
    for _, text, bits, rate in actual:
        assert 0 < bits == pytest.approx(rate * (len((text or "").encode()) + 1))
    rates = {row[0]: row[3] for row in actual}
    assert (
        rates[1001] < 2
        and rates[1002] > 3.7
        and rates[7] == pytest.approx(rates[1001], rel=0.1)
    )
    assert_extra_columns_preserved(scored_df, "bits")


def test_untrained_model_uses_eight_bits_per_byte(spark):
    model = context_mixing.train_context_model(make_docs_df(spark, []), slot_bits=10)
    np.testing.assert_allclose(
        model.code_lengths([b"", b"a" * 999]), [8, 8000], rtol=1e-4
    )


@pytest.mark.parametrize("frequent_words", [1, 50, unigrams.FREQUENT_WORDS])
def test_unigram_scores_do_not_depend_on_which_words_are_broadcast(
    strained, frequent_words
):
    rows = [
        *make_edge_case_rows(2000),
        *((n, prose(n, 30) + " Unseen") for n in range(1000, 1020)),
    ]
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id and doc_id < 1000
        for token in tokens(text)
    )
    docs = make_docs_df(strained, rows)
    model = unigrams.count_unigrams(docs.where("doc_id < 1000 AND doc_id <> 0"))
    scored_df = unigrams.score_unigrams(docs, model, frequent_words)
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))
    assert_same_rows(
        collect_rows(scored_df.select("doc_id", "n_tokens", "n_known", "base_score")),
        [(doc_id, *reference_unigram_stats(text, counts)) for doc_id, text in rows],
    )
    assert_extra_columns_preserved(scored_df, "n_tokens")


def test_scores_query_outperforms_zlib_on_held_out_sample_documents(spark, samples):
    texts = dict(read_rows(samples / "sf0.01", "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    actual = collect_rows(queries.language_model_scores(spark, samples / "sf0.01"))

    stats = (
        (doc_id, *reference_unigram_stats(text, counts))
        for doc_id, text in texts.items()
    )
    expected = [
        (doc_id, doc_id in held_out_ids, *token_counts, counts.total(), score)
        for doc_id, *token_counts, score in stats
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    model_bytes = -sum(row[6] for row in actual if row[1]) / math.log10(256)
    compressed = zlib.compress(
        "".join(texts[doc_id] for doc_id in held_out_ids).lower().encode()
    )
    assert model_bytes < 0.9 * len(compressed)
