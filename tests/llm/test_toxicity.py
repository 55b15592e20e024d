"""Test the toxicity classifier on held-out texts. The insults are synthetic nonsense words."""

import random
import zlib

import numpy as np
import pytest

from orderloom.llm import queries, toxicity
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    prose,
    read_rows,
    write_corpus,
)

pytestmark = pytest.mark.side_by_side

INSULTS = ("grubwump", "fizzbudgy", "whopjaw")
LABEL_SCHEMA = "doc_id long, toxic int"


def insulting(seed, length, insults=INSULTS):
    rng = random.Random(seed)
    words = prose(seed, length).split()
    for _ in range(1 + length // 40):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


TRAINING = [
    (n, (prose if n % 5 else insulting)(n, 20 + n % 170)) for n in range(1000, 1400)
]
LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in TRAINING]


@pytest.fixture(scope="module")
def model(strained):
    edge_case_labels = [
        (None, 1),
        (1001, None),
        (1002, 7),
        (1000, 0),
        (5555, 1),
        (-3, 0),
        (900, 0),
    ]
    labels = make_docs_df(strained, LABELS + edge_case_labels, LABEL_SCHEMA)
    docs = make_docs_df(strained, TRAINING + make_edge_case_rows(10))
    return toxicity.train_toxicity_model(docs, labels, sample_rows=300)


def test_flags_unseen_misspellings_but_not_clean_texts(model):
    misspellings = ("GRUBWUMPS!", "fizbudgy", "wh0pjaw", "grubbwump,")
    toxic_texts = [insulting(n, 15, [word]) for n, word in enumerate(misspellings)]
    toxic_texts += [insulting(n, 10 * n) for n in range(1, 60)]
    assert (
        model.scores([text.encode() for text in toxic_texts]).min()
        >= toxicity.THRESHOLD
    )
    assert model.scores([prose(n, n).encode() for n in range(300)]).max() < 0.1


def test_score_is_softmax_of_mean_subword_embedding(model):
    text = "(Grubwump) tane é whopjaws ..."
    padded_words = [f" {word} " for word in ("grubwump", "tane", "é", "whopjaws")]
    ngrams = [
        word[i : i + n]
        for word in padded_words
        for n in range(3, 7)
        for i in range(len(word) - n + 1)
    ]
    embeddings = dict(
        zip(model.vocabulary.view(np.uint64).tolist(), model.vectors, strict=True)
    )
    embedding_sum = 0
    for ngram in ngrams:
        ngram_hash = (
            sum(
                ord(char) * 0x9E3779B97F4A7C15**k
                for k, char in enumerate(reversed(ngram))
            )
            % 2**64
        )
        embedding_sum += embeddings.get(ngram_hash, 0)
    exp_logits = np.exp(
        embedding_sum / (len(ngrams) + 200) @ model.weights + model.bias
    )
    assert model.scores([text.encode()]) == pytest.approx(
        [exp_logits[1] / exp_logits.sum()], abs=1e-12
    )


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    docs = make_docs_df(
        spark, [*make_edge_case_rows(), (1, prose(1, 400_000) + " whopjaw" * 15_000)]
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert_same_rows(
        collect_rows(filtered_df.select("doc_id", "text")), make_edge_case_rows()
    )
    assert filtered_df.columns == docs.columns
    assert_extra_columns_preserved(toxicity.score_toxicity(docs, model), "score")


@pytest.mark.parametrize(
    "labels", [[], LABELS[1:5], LABELS[::5]], ids=["none", "clean", "toxic"]
)
def test_scores_are_neutral_unless_trained_on_both_classes(spark, labels):
    model = toxicity.train_toxicity_model(
        make_docs_df(spark, TRAINING), make_docs_df(spark, labels, LABEL_SCHEMA)
    )
    assert list(model.scores([b"", b"grubwump"])) == [0.5, 0.5]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {
        doc_id for doc_id, _ in TRAINING if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    labels = [(doc_id, 1, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in LABELS]
    corpus_dir = write_corpus(tmp_path, documents=TRAINING, labels=labels)
    actual = collect_rows(queries.toxicity_scores(spark, corpus_dir))
    expected = [(doc_id, doc_id in held_out_ids, toxic) for doc_id, toxic in LABELS]
    assert_same_rows([(*row[:2], row[3]) for row in actual], expected)


def test_held_out_accuracy_on_sample_documents(spark, samples):
    labels = dict(read_rows(samples / "sf0.1", "labels", "doc_id", "toxic"))
    results = collect_rows(queries.toxicity_scores(spark, samples / "sf0.1"))
    pairs = np.array(
        [
            (labels[doc_id], predicted)
            for doc_id, held_out, _, predicted in results
            if held_out and doc_id in labels
        ]
    )
    assert (
        pairs[pairs[:, 0] == 1, 1].mean() > 0.85
        and pairs[pairs[:, 0] == 0, 1].mean() < 0.005
    )
