"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators.export import EXPORT_SORT_COLUMNS, sort_export
from orderloom.plans import quality, sales
from orderloom.scaling import skew, windows
from orderloom.sources.folder import DataFolder
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def lopsided(strained):
    """Return a skewed DataFrame of 3000 rows: a third have key -1 and a sixth have a null key."""
    return strained.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 6 = 1 THEN NULL ELSE id % 500 END AS key",
        "if(id % 7 = 0, NULL, pmod(hash(id), 5)) AS tie",
        "if(id % 211 = 0, id, NULL) AS rare",
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "global"])
def test_sliced_windows_match_native_windows(lopsided, keys):
    sliced_df = windows.with_window_measures(
        lopsided,
        keys,
        ["tie", "id"],
        number=windows.row_number(),
        running=windows.running_sum("id"),
        whole=windows.group_sum("id"),
        before=windows.previous_row("rare"),
        after=windows.next_row("rare"),
        first=windows.first_row("id"),
        filled=windows.last_non_null(F.col("rare")),
    )
    window = Window.partitionBy(*keys).orderBy("tie", "id")
    expected_df = lopsided.withColumns(
        {
            "number": F.row_number().over(window),
            "running": F.sum("id").over(window),
            "whole": F.sum("id").over(Window.partitionBy(*keys)),
            "before": F.lag(F.struct("rare")).over(window),
            "after": F.lead(F.struct("rare")).over(window),
            "first": F.first(F.struct("id")).over(window),
            "filled": F.last("rare", ignorenulls=True).over(window),
        }
    )
    assert "_slice" in get_physical_plan(sliced_df)
    assert_same_rows(collect_rows(sliced_df), collect_rows(expected_df))


def test_slice_size_is_bounded_relative_to_hot_key_threshold(lopsided):
    groups = windows.OrderedGroups.of(lopsided, ["key"], ["tie", "id"])
    max_slice_rows = (
        groups._rows.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows <= 3 * skew.get_hot_key_threshold(lopsided)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_children_with_hot_keys_matches_plain_join(strained, lopsided, how):
    parents_df = strained.range(-3, 600).selectExpr(
        "nullif(id, -3) AS key", "id * 2 AS value"
    )
    joined_df = skew.join_children(parents_df, lopsided, "key", how)
    assert skew.find_hot_keys(lopsided, "key") == [-1]
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(parents_df.join(lopsided, "key", how))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_is_salted_and_matches_plain_join(strained, lopsided, how):
    lookup_df = strained.range(-3, 300).selectExpr(
        "nullif(id, -3) AS key", "id * 2 AS value"
    )
    joined_df = skew.join_lookup(lopsided, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(lopsided.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("count", [0, 3, 2000])
def test_key_filter_matches_left_semi_join(strained, lopsided, count):
    keys = strained.range(count).selectExpr("id * 3 - 1 AS key")
    expected_df = lopsided.join(keys, "key", "left_semi").select(lopsided.columns)
    assert_same_rows(
        collect_rows(skew.build_key_filter(keys)(lopsided)), collect_rows(expected_df)
    )


def test_skew_join_optimization_is_enabled_unless_caller_overrides_it(spark, samples):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    default = spark.newSession()
    overridden = spark.newSession()
    overridden.conf.set(config_key, "false")
    values = [
        DataFolder(s, samples).spark.conf.get(config_key) for s in (default, overridden)
    ]
    assert values == ["true", "false"]


def test_period_report_pushes_down_min_order_id_to_large_line_item_scan(spark, samples):
    session = spark.newSession()
    session.conf.set(skew.GROUP_ROWS_SETTING, "20")
    plan = get_physical_plan(sales.sales_summary(session, samples / "sf0.001"))
    assert "GreaterThanOrEqual(order_id," in plan


def test_lookup_is_broadcast_only_when_stored_size_is_small(strained):
    df = strained.range(20_000).withColumn("key", F.xxhash64("id"))
    small_df, large_df = (
        skew.prepare_lookup(df.select("key").limit(n)) for n in (5, 10_000)
    )
    assert "Broadcast" in get_physical_plan(df.join(small_df, "key"))
    assert "Broadcast" not in get_physical_plan(df.join(large_df, "key"))


def test_sort_export_distributes_duplicate_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(4000).selectExpr(
        [f"id DIV 9999 AS {col}" for col in EXPORT_SORT_COLUMNS]
    )
    assert sort_export(df).rdd.glom().map(len).max() <= 2000


def test_summary_prunes_columns_and_pushes_down_filters_and_window_limit(
    spark, samples
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(sales.sales_summary(session, samples / "sf0.001"))
    assert "GreaterThanOrEqual(date," in plan
    assert "1, Partial" in plan and "WindowGroupLimit" in plan
    assert "struct<order_id:bigint,revenue:decimal(18,2),cost:decimal(18,2)>" in plan
    assert "LessThanOrEqual(qty,0)" in get_physical_plan(
        quality.check_qty(session, samples / "sf0.001")
    )


def test_quality_gate_scans_each_table_once(spark, samples):
    assert (
        get_physical_plan(quality.quality_gate(spark, samples / "sf0.001")).count(
            "FileScan"
        )
        == 3
    )
