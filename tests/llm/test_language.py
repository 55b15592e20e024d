"""Test code lengths against a reference PPM coder with exclusions, and check held-out accuracy."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderloom.llm import language, queries
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    WORDS,
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    prose,
    read_rows,
    vocabulary,
)

pytestmark = pytest.mark.side_by_side

SCHEMA = "doc_id long, text string, lang string"
VOCABULARIES = {
    "aa": WORDS,
    "bb": vocabulary("sch ü ber en ta pf"),
    "cc": vocabulary("да не ко"),
}
TRAINING = [
    (n, prose(n, 80, words), lang)
    for lang, words in VOCABULARIES.items()
    for n in range(9)
]


def iter_byte_contexts(text, order):
    data = b"\xff" * order + text.encode()
    for pos in range(order, len(data)):
        yield [data[pos - length : pos] for length in range(order, -1, -1)], data[pos]


def reference_code_length(text, train_texts, order):
    counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair for doc in train_texts for pair in iter_byte_contexts(doc, order)
    ):
        for context in contexts:
            counts[context][byte] += 1
    for contexts, byte in iter_byte_contexts(text, order):
        excluded = set()
        for byte_counts in (counts[ctx] for ctx in contexts if ctx in counts):
            total = len(byte_counts) + sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            )
            bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 7])
def test_code_lengths_match_reference(spark, order):
    ignored_rows = [(1, "zzz", None), (2, None, "dd"), (None, "", "dd"), *TRAINING[:2]]
    models = language.train_language_models(
        make_docs_df(spark, TRAINING + ignored_rows, SCHEMA), order
    )
    texts = [
        "",
        "z",
        "🪑 Ta",
        *(prose(50, 30, words) for words in VOCABULARIES.values()),
    ]
    corpora = [
        [text for _, text, lang in TRAINING if lang == name] for name in VOCABULARIES
    ]
    expected = [
        [reference_code_length(text, corpus, order) for corpus in corpora]
        for text in texts
    ]
    assert models.languages == list(VOCABULARIES)
    actual = models.code_lengths([text.encode() for text in texts])
    np.testing.assert_allclose(actual, expected, atol=1e-4)


def test_handles_edge_cases_and_long_text_with_misleading_prefix(strained):
    models = language.train_language_models(
        make_docs_df(strained, TRAINING, SCHEMA), sample_bytes=6000
    )
    mixed_text = f"{prose(1, 2000)} {prose(2, 300_000, VOCABULARIES['cc'])}"
    rows = [*make_edge_case_rows(10), (1000, mixed_text)]
    predictions_df = language.identify_languages(make_docs_df(strained, rows), models)
    actual = collect_rows(predictions_df.select("doc_id", "text", "lang_pred", "score"))
    assert_same_rows([row[:2] for row in actual], rows)
    for _, text, lang_pred, score in actual:
        if any(map(str.isalpha, text or "")):
            assert lang_pred in VOCABULARIES and 1 / 3 <= score <= 1
        else:
            assert (lang_pred, score) == ("und", 0)
    assert (1000, mixed_text, "cc", 1) in actual
    assert_extra_columns_preserved(predictions_df, "lang_pred", "score")

    code_lengths = models.code_lengths([b"tane " * 300_000, b"tane " * 600_000])
    np.testing.assert_allclose(code_lengths[1], 2 * code_lengths[0], rtol=1e-4)


def test_ties_pick_first_language_and_untrained_model_returns_und(spark):
    tied_models = language.train_language_models(
        make_docs_df(spark, [(1, "same", "yy"), (2, "same", "xx")], SCHEMA)
    )
    assert tied_models.identify([b"other"]) == [("xx", 0.5)]
    assert language.train_language_models(make_docs_df(spark, [], SCHEMA)).identify(
        [b"a"]
    ) == [("und", 0)]


def test_held_out_accuracy_on_sample_documents(spark, samples):
    labels = dict(read_rows(samples / "sf0.01", "documents", "doc_id", "lang"))
    actual = collect_rows(queries.identified_languages(spark, samples / "sf0.01"))
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels
    ]
    assert_same_rows([row[:2] for row in actual], expected_split)
    assert (
        np.mean(
            [
                labels[doc_id] == lang_pred
                for doc_id, held_out, lang_pred, _ in actual
                if held_out
            ]
        )
        > 0.98
    )
