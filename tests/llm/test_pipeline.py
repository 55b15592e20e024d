"""Test the pipeline on a synthetic corpus with known bad documents, and all queries on empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.llm import queries
from orderloom.llm.rows import sample_by_label
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    TABLES,
    make_docs_df,
    make_edge_case_rows,
    prose,
    write_corpus,
)
from tests.llm.test_sharding import get_shard_sizes
from tests.llm.test_toxicity import insulting

pytestmark = pytest.mark.side_by_side

PASSAGE = " ".join(f"question{n}" for n in range(14))
TOXIC = {n: insulting(n, 100) for n in range(60)}
CLEAN = {n: prose(n, 100) for n in range(100, 300)} | {300: prose(300, 5000)}
DUPLICATES = {400: CLEAN[100], 401: CLEAN[101].upper(), 402: CLEAN[300] + " more"}
CONTAMINATED = {500: f"{prose(500, 50)} {PASSAGE.title()}"}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    texts = TOXIC | CLEAN | DUPLICATES | CONTAMINATED
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (doc_id, text, "aa", "web", len(text)) for doc_id, text in texts.items()
        ],
        labels=[(doc_id, 1, int(doc_id in TOXIC)) for doc_id in texts if doc_id % 4],
        benchmark=[(1, PASSAGE)],
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


def test_pipeline_drops_bad_documents_and_mixes_and_shards_all_clean_ones(
    spark, planted
):
    result = corpus_pipeline.run(spark, planted)
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    rows = collect_rows(result)
    copy_counts = Counter(row[:2] for row in rows)
    assert copy_counts.keys() == CLEAN.items() and set(copy_counts.values()) == {1, 2}
    assert abs(sum(len(row[1].split()) for row in rows) - 1.5 * 25_000) <= 2500
    assert (
        len(
            get_shard_sizes(
                (text, len(text), *shard_slot) for _, text, _, _, _, *shard_slot in rows
            )
        )
        == 24
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_preserves_edge_case_rows_and_extra_columns(
    strained, planted, name, stage
):
    rows = [(*row, None, None, None) for row in make_edge_case_rows()]
    docs = make_docs_df(strained, rows, TABLES["documents"])
    result = stage(strained, docs, planted)
    actual = [row[:5] for row in collect_rows(result)]
    assert sorted(result.columns) == sorted(docs.columns)
    if name == "near_duplicates":
        blank_rows = [row for row in rows if not (row[1] or "").strip()]
        assert_same_rows(actual, list(set(rows) - set(blank_rows[1:])))
    elif name == "mixing":
        assert (
            {row for row in rows if (row[1] or "").strip()} <= set(actual) <= set(rows)
        )
    else:
        assert_same_rows(actual, rows)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.found_secrets,
        queries.language_model_scores,
        queries.balanced_shards,
        queries.nearest_neighbours,
        queries.benchmark_overlap,
        queries.toxicity_scores,
        queries.near_duplicates,
        queries.source_mix,
        queries.identified_languages,
        queries.archived_pages,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty, query):
    assert collect_rows(query(spark, empty)) == []


def test_sample_by_label_meets_budget_and_keeps_all_rows_of_rare_labels(spark):
    df = spark.range(20_000).selectExpr("id", "nullif(least(id DIV 50, 2), 1) AS label")
    partitionings = df, df.coalesce(1)
    first, second = (
        collect_rows(sample_by_label(input_df, F.lit(3), 6000))
        for input_df in partitionings
    )
    label_counts = Counter(label for _, label in first)
    assert (
        label_counts.keys() == {0, 2}
        and label_counts[0] == 50
        and 1000 <= label_counts[2] < 1030
    )
    assert_same_rows(first, second)
    with pytest.raises(ValueError, match="too many"):
        sample_by_label(df.withColumn("label", F.col("id")), F.lit(3), 6000)
