"""Test that source mixing meets its targets with minimal document repetition."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from orderloom.llm import mixing, queries
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    prose,
    write_corpus,
)

pytestmark = pytest.mark.side_by_side


def test_capped_targets_match_hand_computed_values():
    # By weight, a would get 300 and c 200. Both are capped, c only after redistributing a's excess.
    sizes = {"a": 10, "b": 500, "c": 150, "d": 9}
    weights = {"a": 3, "b": 1, "c": 2, "d": 0}
    assert mixing.compute_capped_targets(sizes, weights, 600, 2) == {
        "a": 20,
        "b": 280,
        "c": 300,
        "d": 0,
    }
    assert mixing.compute_capped_targets({None: 5}, {None: 1}, 600, 2) == {None: 10}


@pytest.mark.parametrize("seed", range(12))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    source_sets = [("a",), ("b",), ("a", "b"), ("b", None), ("a", None)]
    patterns = {pattern: rng.choice([1, 2]) for pattern in rng.sample(source_sets, 3)}
    quotas = {source: rng.randint(0, 4) for source in ("a", "b", None)}
    arcs = [(source, pattern) for pattern in patterns for source in pattern]

    def evaluate_flow(amounts):
        """Return (total flow, negated cost), where a unit costs the epoch count it reaches."""
        pattern_flow, source_flow = Counter(), Counter()
        for (source, pattern), amount in zip(arcs, amounts, strict=True):
            pattern_flow[pattern] += amount
            source_flow[source] += amount
        if any(
            pattern_flow[key] > 2 * patterns[key] for key in pattern_flow
        ) or source_flow - Counter(quotas):
            return -1, 0
        return pattern_flow.total(), -sum(
            n * (n + 1) / 2 / patterns[key] for key, n in pattern_flow.items()
        )

    flow = mixing.solve_min_cost_flow(patterns, quotas, 2)
    actual = [flow.get(source, Counter())[pattern] for source, pattern in arcs]
    assert evaluate_flow(actual) == max(
        map(evaluate_flow, product(range(5), repeat=len(arcs)))
    )


def test_shared_documents_are_allocated_to_minimize_repetition(strained):
    memberships = [["web"], ["web"], ["books", "web", "web"], ["books"], None, []]
    rows = [(n, memberships[n % 6], 10) for n in range(1200)] + [(None, ["web"], None)]
    docs = make_docs_df(
        strained, rows, "doc_id long, sources array<string>, words long"
    )
    columns = F.col("sources"), F.col("words"), F.col("doc_id")
    pools = [
        mixing.SourcePool.of(df, *columns, seed)
        for df, seed in ((docs, 0), (docs.coalesce(1), 0), (docs, 1))
    ]
    assert pools[0].source_sizes == {"books": 4000, "web": 6000}
    selections = [pool.select({"books": 5000, "web": 1000}, 2) for pool in pools]
    baseline, coalesced, reseeded = (
        dict(collect_rows(df.select("doc_id", "taken_for"))) for df in selections
    )
    assert baseline == coalesced != reseeded

    sample_counts = Counter(
        (n % 6 or 1, source) for n in range(1200) for source in baseline[n]
    )
    assert sample_counts == {(1, "web"): 100, (2, "books"): 250, (3, "books"): 250}
    assert {len(baseline[n]) for n in range(1200) if n % 6 in (2, 3)} == {1, 2}
    assert_extra_columns_preserved(selections[0], "taken_for")

    mixed_df = pools[0].mix({"books": 5000, "web": 1000}, 2)
    assert mixed_df.columns == docs.columns
    assert sorted(row[0] for row in collect_rows(mixed_df)) == [
        n for n in range(1200) for _ in baseline[n]
    ]
    with pytest.raises(ValueError, match="combinations"):
        mixing.SourcePool.of(docs, *columns, max_patterns=3)


def test_source_mix_assigns_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    # The last two non-null names sort in the opposite order in UTF-16.
    sizes = {"B": 1000, "a": 30_000, "～": 12_000, "🪑": 9000, None: 8000}
    rows = [
        (f"{name}{n}", name) for name, size in sizes.items() for n in range(size // 50)
    ]
    rows = [(n, prose(seed, 50), None, name) for n, (seed, name) in enumerate(rows)]
    actual = collect_rows(
        queries.source_mix(spark, write_corpus(tmp_path, documents=rows))
    )
    # Of 90,000 words, the two sources of weight 3 are capped. The others share 70,000 as 1:2:1.
    # That exceeds two more caps, which leaves 30,000 for the largest source.
    targets = {"B": 2000, "a": 30_000, "～": 24_000, "🪑": 18_000, None: 16_000}
    sampled_words = Counter()
    for _, size, source_size, target, words, source in actual:
        assert (size, source_size, target) == (
            50,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert words in (0, 50, 100)
        sampled_words[source] += words
    assert len(actual) == len(rows) and sampled_words == targets


def test_source_mix_handles_edge_case_rows(strained, tmp_path):
    rows = [(*row, None, "odd") for row in make_edge_case_rows()] + [
        (1, None, None, "wordless")
    ]
    rows += [(n, prose(n, n % 300), None, "hot") for n in range(1000, 3000)]
    actual = collect_rows(
        queries.source_mix(strained, write_corpus(tmp_path, documents=rows))
    )
    expected = [(row[0], len((row[1] or "").encode().split())) for row in rows]
    assert_same_rows([row[:2] for row in actual], expected)
    by_source = defaultdict(list)
    for _, size, _, target, sampled_words, source in actual:
        assert sampled_words in (0, size, 2 * size)
        by_source[source, target].append((size, sampled_words))
    for (_, target), source_rows in by_source.items():
        assert (
            abs(sum(sampled_words for _, sampled_words in source_rows) - target)
            <= max(source_rows)[0] / 2 + 1
        )
