"""Test benchmark overlap detection against a brute-force n-gram comparison."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from orderloom.llm import decontamination, queries
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    prose,
    read_rows,
)

pytestmark = pytest.mark.side_by_side

ITEM_SCHEMA = "item_id long, text string"
NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve"
# These two words have the same length and the same first and last eight bytes.
LONG_WORD = "abcdefghXabcdefgh"
LOOK_ALIKE = "abcdefghYabcdefgh"
ITEMS = [
    *(
        (2, NUMBER_WORDS),
        (10, NUMBER_WORDS),
        (10, NUMBER_WORDS),
        (3, "Zig-zag!"),
        (4, "ÉCOLE"),
        (5, LONG_WORD),
    ),
    *((None, "no id"), (6, None), (7, " ... "), (8, "la " * 30), (9, prose(9, 40))),
]
TEXTS = [
    "So: ONE, two;three_four\nfive six seven eight nine TEN. Then zig  zag",
    "two three four five six seven eight nine ten",
    "it ends in zig",
    "zag is how it begins",
    *("école", "ÉCOLE", LONG_WORD, LOOK_ALIKE, "la " * 9, "la " * 12),
    f"{prose(3, 400_000)} {prose(9, 40)}",
]
ROWS = [*enumerate(TEXTS, start=100), *make_edge_case_rows(10)]


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlaps(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 250])
def test_overlap_matches_reference_regardless_of_broadcast_size(strained, index_bytes):
    docs = make_docs_df(strained, ROWS)
    items = make_docs_df(strained, ITEMS, ITEM_SCHEMA)
    overlap_df = decontamination.find_overlap(docs, items, index_bytes=index_bytes)
    actual_df = overlap_df.select("doc_id", "n_words", "hit_words", "item_ids")
    assert_same_rows(collect_rows(actual_df), list(reference_overlaps(ROWS, ITEMS)))
    assert_extra_columns_preserved(overlap_df, "n_words")


def test_removes_contaminated_documents_or_passages(spark):
    docs = make_docs_df(spark, ROWS)
    items = make_docs_df(spark, ITEMS, ITEM_SCHEMA)
    clean_rows = [
        row
        for row, overlap in zip(ROWS, reference_overlaps(ROWS, ITEMS), strict=True)
        if not overlap[2]
    ]
    filtered_df = decontamination.drop_contaminated(docs, items)
    assert_same_rows(collect_rows(filtered_df.select("doc_id", "text")), clean_rows)

    redacted_df = decontamination.remove_contaminated_passages(docs, items)
    rows = collect_rows(redacted_df.select("doc_id", "text"))
    assert len(rows) == len(ROWS) and set(clean_rows) <= set(rows)
    assert {(100, "So: . Then "), (105, ""), (110, prose(3, 400_000) + " ")} <= set(
        rows
    )
    assert filtered_df.columns == redacted_df.columns == docs.columns


def test_empty_benchmark_drops_no_documents(spark):
    docs = make_docs_df(spark, make_edge_case_rows(10))
    filtered_df = decontamination.drop_contaminated(
        docs, make_docs_df(spark, [], ITEM_SCHEMA)
    )
    assert_same_rows(collect_rows(filtered_df), collect_rows(docs))


def test_overlap_query_matches_reference_on_sample_documents(spark, samples):
    folder = samples / "sf0.01"
    rows = read_rows(folder, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, ids in reference_overlaps(
            rows, read_rows(folder, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(collect_rows(queries.benchmark_overlap(spark, folder)), expected)
