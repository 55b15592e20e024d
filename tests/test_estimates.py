"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from orderloom.operators.estimates import find_heavy_hitter_skus
from orderloom.plans import estimates
from orderloom.plans.shared_sql import EXPORT
from tests.comparing import connect, collect_rows

pytestmark = pytest.mark.side_by_side
parametrize_datasets = pytest.mark.parametrize("tables", ["sample", "hostile"])


@pytest.fixture(scope="module")
def folders(samples, hostile):
    return {"sample": samples / "sf0.1", "hostile": hostile}


def pair_with_exact(approx_df, folder, sql):
    """Pair each approximate row with its exact values, using the first two columns as the key."""
    with connect(folder) as conn:
        exact = {row[:2]: row[2:] for row in conn.execute(sql).fetchall()}
    rows = collect_rows(approx_df)
    assert len(rows) == len(exact) and {row[:2] for row in rows} == exact.keys()
    return [(row, exact[row[:2]]) for row in rows]


def assert_close_counts(pairs):
    for (_, _, count, *approx_distinct_counts), (
        exact_count,
        *exact_distinct_counts,
    ) in pairs:
        assert count == exact_count
        assert approx_distinct_counts == pytest.approx(
            exact_distinct_counts, rel=0.05, abs=2
        )


@parametrize_datasets
def test_approx_summary_counts_within_tolerance(spark, folders, tables):
    folder = folders[tables]
    sql = f"""
        SELECT channel, seller, count(sku), count(DISTINCT order_id), count(DISTINCT sku)
        FROM {EXPORT} WHERE seller IS NOT NULL GROUP BY channel, ROLLUP (seller)"""
    assert_close_counts(
        pair_with_exact(estimates.approx_summary_counts(spark, folder), folder, sql)
    )


@parametrize_datasets
def test_approx_rolling_orders_within_tolerance(spark, folders, tables):
    folder = folders[tables]
    sql = """
        SELECT channel, today, count(*) FILTER (date::DATE = today),
               count(DISTINCT external_id) FILTER (date::DATE > today - 7),
               count(DISTINCT external_id)
        FROM (SELECT DISTINCT channel, date::DATE AS today FROM order_versions)
        JOIN order_versions USING (channel)
        WHERE date::DATE BETWEEN today - 89 AND today GROUP BY ALL"""
    assert_close_counts(
        pair_with_exact(estimates.approx_rolling_orders(spark, folder), folder, sql)
    )


@parametrize_datasets
def test_approx_margin_quantiles_within_tolerance(spark, folders, tables):
    folder = folders[tables]
    sql = f"""
        SELECT channel, unnest([1, 5, 25, 50, 75, 95, 99]), list(margin::DOUBLE ORDER BY margin)
        FROM {EXPORT} WHERE sku IS NOT NULL GROUP BY channel"""
    quantiles_df = estimates.approx_margin_quantiles(spark, folder)
    for (_, percentile, count, margin), (margins,) in pair_with_exact(
        quantiles_df, folder, sql
    ):
        lower_rank = bisect_left(margins, margin)
        upper_rank = bisect_right(margins, margin)
        assert count == len(margins) and upper_rank > lower_rank
        assert (
            100 * lower_rank <= (percentile + 0.5) * count
            and 100 * upper_rank >= (percentile - 0.5) * count
        )


@parametrize_datasets
def test_heavy_hitter_skus_within_tolerance(spark, folders, tables):
    folder = folders[tables]
    with connect(folder) as conn:
        exact = dict(
            conn.sql("SELECT sku, count(*) FROM order_items GROUP BY 1").fetchall()
        )
    exact_total = sum(exact.values())
    heavy_hitters = collect_rows(estimates.heavy_skus(spark, folder))
    assert {row[0] for row in heavy_hitters} >= {
        sku for sku in exact if exact[sku] >= 0.005 * exact_total
    }
    for sku, estimate, total_items in heavy_hitters:
        assert total_items == exact_total and exact[sku] >= 0.004 * exact_total
        assert abs(estimate - exact[sku]) <= 0.001 * exact_total


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    sku_expr = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 260 = 1 THEN 'light' ELSE string(id) END AS sku"
    ((sku, estimate, total_items),) = collect_rows(
        find_heavy_hitter_skus(spark.range(400_000).selectExpr(sku_expr))
    )
    assert (sku, total_items) == ("", 400_000) and abs(estimate - 2_000) <= 400
