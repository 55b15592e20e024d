"""Tests for secret scanning. All credentials here are synthetic random strings."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from orderloom.llm import automata, queries, secret_scan
from tests.comparing import assert_same_rows, make_df, collect_rows
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    prose,
    read_rows,
    vocabulary,
    write_corpus,
)

pytestmark = pytest.mark.side_by_side

HEX = "0123456789abcdef"
UPPER = string.ascii_uppercase + string.digits
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def random_token(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reference_secret_scan(doc_id, text):
    text = text or ""
    spans_by_kind = [
        [
            match.span()
            for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(match[2]) >= 8
        ],
        [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 16
        ],
        [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 32
        ],
    ]
    spans = sorted(
        (start, kind, end) for kind in range(3) for start, end in spans_by_kind[kind]
    )
    serialized = ",".join(
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in spans
    )
    return (
        doc_id,
        *map(len, spans_by_kind),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_rules_match_reference_regexes_on_edge_cases(spark, tmp_path):
    texts = [
        f"🪑é API_KEY': '{random_token(1, 32, HEX)}' and Passwd=1234567 or secret  =  12345678",
        f"token=token=abcdefgh AKIA{random_token(2, 11, UPPER)} xAKIA{random_token(3, 12, UPPER)}y",
        f"{random_token(4, 31, HEX)} g{random_token(5, 33, HEX)}G ſecret=abcdefghi toKen=abcdefghi",
        f"token=a:password\n=abcdefghi apikey:AKIA{random_token(6, 16, UPPER)} token=secret = 12345678",
        prose(1, 400_000) + " password: at-the-very-end",
    ]
    rows = [*enumerate(texts, start=100), *make_edge_case_rows(10)]
    actual = collect_rows(
        queries.found_secrets(spark, write_corpus(tmp_path, documents=rows))
    )
    assert_same_rows(
        [row[:5] for row in actual], [reference_secret_scan(*row)[:5] for row in rows]
    )


def test_assignment_spans_start_at_keyword_and_sort_by_start_offset(spark, tmp_path):
    # These credentials are synthetic test data.
    spans_by_text = {
        '🪑 token = "abcdefgh"': "assign:2:19",
        f"secret:{'0f' * 16}": "assign:0:39,hex:7:39",
        f"{'0' * 31}apikey=abcdefgh": "hex:0:32,assign:31:46",
        f"token=AKIA{'Z' * 12} passwd=short": "assign:0:22,access:6:22",
    }
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(spans_by_text)))
    secrets_df = queries.found_secrets(spark, corpus_dir).select(
        "doc_id", "base_sha256", "spans"
    )
    expected = [
        (doc_id, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, spans in enumerate(spans_by_text.values())
    ]
    assert_same_rows(collect_rows(secrets_df), expected)


def test_sample_documents_keep_base_spans_without_false_positives(spark, samples):
    corpus_dir = samples / "sf0.01"
    expected = [
        reference_secret_scan(*row)
        for row in read_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(collect_rows(queries.found_secrets(spark, corpus_dir)), expected)


def test_state_merging_keeps_fixed_prefix_and_collapses_random_suffix():
    automaton = automata.infer_automaton(
        [f"key_{random_token(n, 24, HEX)}" for n in range(400)]
    )
    assert len(automaton.costs) == len("key_") + 1
    np.testing.assert_allclose(np.exp2(-np.array(automaton.costs)).sum(axis=1), 1)
    matching_bits, wrong_prefix_bits, wrong_alphabet_bits = (
        automaton.bits(automata.encode_symbols(value))
        for value in (
            f"key_{random_token(-1, 24, HEX)}",
            f"abc_{random_token(-1, 24, HEX)}",
            "key_" + "z" * 24,
        )
    )
    assert (
        4 * 24 < matching_bits < 4 * 24 + 10
        and min(wrong_prefix_bits, wrong_alphabet_bits) > matching_bits + 30
    )


def test_detects_and_redacts_bare_tokens_using_format_learned_from_assignments(
    strained,
):
    long_words = vocabulary("inter nation alis ation counter measure ments", 200)
    assignment_texts = [
        f"{prose(n, 40, long_words)} token: tk_{random_token(n, 30)}"
        for n in range(150)
    ]
    token_length_word = "counterinternationalisationnation"
    bare_texts = [
        f"é see tk_{random_token(n, 30)}. Then {token_length_word}"
        for n in range(200, 220)
    ]
    docs = make_docs_df(
        strained,
        [*enumerate(assignment_texts), *enumerate(bare_texts, start=200), (None, None)],
    )
    formats = secret_scan.train_secret_formats(
        secret_scan.extract_credentials(docs), docs
    )

    scanned_df = docs.select(
        "doc_id",
        secret_scan.find_secret_spans("text", formats),
        secret_scan.redact_secrets("text", formats),
    )
    for doc_id, spans, redacted in collect_rows(scanned_df):
        if doc_id is None:
            assert (spans, redacted) == ([], None)
        elif doc_id < 200:
            assert [span["kind"] for span in spans] == ["assign"] and redacted.endswith(
                ": [SECRET]"
            )
        else:
            assert [tuple(span.values())[:4] for span in spans] == [
                ("learned", 6, 39, "assign")
            ]
            assert redacted.startswith("é see [SECRET]. Then")


def infer_test_format(spark, values, **options):
    """Train a secret format on `values` against a background corpus of long words and paths."""
    words = vocabulary("inter nation alis ation counter measure ments keys/ home/", 200)
    docs = make_docs_df(spark, [(n, prose(n, 40, words)) for n in range(100)])
    credentials = make_df(
        spark, [("tk", value) for value in values], "label string, value string"
    )
    return secret_scan.train_secret_formats(credentials, docs, **options)


def test_detects_tokens_of_unseen_lengths_and_inside_paths(spark):
    # These tokens and paths are synthetic test data.
    formats = infer_test_format(
        spark, [f"tk_{random_token(n, 30)}" for n in range(150)]
    )
    path = "internationalisation/countermeasurements/keys/" * 4
    expected = {
        f"see tk_{random_token(-n, n)}.": "see [SECRET]." for n in (20, 29, 31, 60)
    } | {
        f"é {path}tk_{random_token(200, 30)}/{path}": f"é {path}[SECRET]/{path}",
        f"{path}tk_{random_token(201, 15)}/{random_token(202, 14)}": f"{path}[SECRET]",
        f"tk_{random_token(203, 30)}/{path}tk_{random_token(204, 31)}": f"[SECRET]/{path}[SECRET]",
        f"{path} counternationalisation": f"{path} counternationalisation",
    }
    docs = make_docs_df(spark, list(enumerate(expected)))
    assert (
        dict(
            collect_rows(
                docs.select("text", secret_scan.redact_secrets("text", formats))
            )
        )
        == expected
    )


def test_length_distribution_includes_unsampled_values_and_sums_to_one(spark):
    # These tokens are synthetic test data.
    values = [
        *(f"tk_{random_token(n, 30)}" for n in range(150)),
        f"tk_{random_token(-1, 77)}",
    ]
    token_format = infer_test_format(
        spark, values, sample_characters=1000, longest_example=50
    ).formats["tk"]
    assert (
        token_format.length_bits(33)
        < token_format.length_bits(80)
        < token_format.length_bits(34)
    )
    assert sum(
        2 ** -token_format.length_bits(n) for n in range(1, 2000)
    ) == pytest.approx(1, abs=1e-3)


def test_invalid_labels_fall_back_to_rules_and_overlaps_are_masked_once(spark):
    rows = [(None, "abc"), ("a", None), ("", "abc"), ("a", "")]
    docs = make_docs_df(
        spark, [(1, f"token={random_token(1, 40, HEX)}; {random_token(2, 30)}")]
    )
    formats = secret_scan.train_secret_formats(
        make_df(spark, rows, "label string, value string"), docs
    )
    assert formats.formats == {}
    redacted_df = docs.select(secret_scan.redact_secrets("text", formats, mask="*"))
    assert collect_rows(redacted_df) == [(f"token=*; {random_token(2, 30)}",)]
