"""Queries that update stored copies of the loaded tables and report the changes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.amounts import cast_decimals_to_double
from orderloom.jobs import archive
from orderloom.jobs.merge import CURRENT_ORDERS, merge_feeds, rebuild_current_orders
from orderloom.model import ITEM_FEED, ORDER_FEED, ORDER_ITEMS, ORDERS, Period, Table
from orderloom.operators import sales
from orderloom.operators.export import with_totals
from orderloom.operators.messages import (
    added_lines,
    apply_versions,
    change_outcomes,
    daily_traffic,
)
from orderloom.plans.defaults import DEFAULT_PERIOD, open_output_store
from orderloom.plans.shared_sql import (
    DEDUP_CLAUSE,
    EXPORT,
    IN_PERIOD,
    ITEM_MESSAGES,
    MERGED_VERSIONS,
    ORDER_MESSAGES,
    WINNERS,
    build_export_sql,
    build_summary_sql,
)
from orderloom.sources.folder import DataFolder


def _build_merge_outcomes_sql(before: str, after: str, key: str) -> str:
    return f"""
    SELECT unnest(if(a.id IS NULL, b, a)),
           CASE WHEN b.id IS NULL THEN 'inserted' WHEN a.id IS NULL THEN 'deleted'
                WHEN a IS DISTINCT FROM b THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM {before} b FULL JOIN {after} a ON a.{key} = b.{key}"""


def upsert_order_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the order feed into a stored copy of the versions and return each row's outcome."""
    data = DataFolder(spark, data_dir)
    store = open_output_store(spark, output)
    if ORDERS.name not in store:
        store.publish(ORDERS.name, data.versions)
    merge_feeds(store, data.order_feed)
    return change_outcomes(*store.base_and_changes(ORDERS.name), "id")


UPSERT_ORDER_VERSIONS_SQL = _build_merge_outcomes_sql(
    "order_versions", MERGED_VERSIONS, "id"
)


def merge_current_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the order feed into the stored winning versions and return each key's outcome."""
    data = DataFolder(spark, data_dir)
    store = open_output_store(spark, output)
    if CURRENT_ORDERS not in store:
        with store.commit() as commit:
            commit.replace(ORDERS.name, data.versions)
            rebuild_current_orders(commit)
    merge_feeds(store, data.order_feed)
    return change_outcomes(*store.base_and_changes(CURRENT_ORDERS), "external_id")


MERGE_CURRENT_ORDERS_SQL = _build_merge_outcomes_sql(
    WINNERS, f"(SELECT * FROM {MERGED_VERSIONS} {DEDUP_CLAUSE})", "external_id"
)


def merge_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the item feed to a stored copy of the order lines and return them with message ids."""
    data = DataFolder(spark, data_dir)
    store = open_output_store(spark, output)
    if ORDER_ITEMS.name not in store:
        store.publish(ORDER_ITEMS.name, data.items)
    merge_feeds(store, item_messages=data.item_feed)
    return cast_decimals_to_double(
        store.read(ORDER_ITEMS.name).select(*ORDER_ITEMS.columns, "msg_id")
    )


MERGE_ORDER_ITEMS_SQL = f"""
SELECT order_id, sku, qty, revenue::DOUBLE AS revenue, cost::DOUBLE AS cost, msg_id
FROM (FROM order_items UNION ALL BY NAME FROM {ITEM_MESSAGES})"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct, duplicate and incomplete messages per feed and send date."""
    data = DataFolder(spark, data_dir)
    order_traffic = daily_traffic(data.order_feed, ORDER_FEED)
    return order_traffic.unionByName(daily_traffic(data.item_feed, ITEM_FEED))


FEED_HEALTH_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, sent_at::DATE AS sent_day, count(DISTINCT msg_id) AS message_count,
           count(*) - message_count AS repeat_count,
           count(DISTINCT msg_id) FILTER (msg_id NOT IN (SELECT msg_id FROM {complete_messages}))
               AS incomplete_count
    FROM {feed} GROUP BY sent_day"""
    for feed, complete_messages in (
        ("order_feed", ORDER_MESSAGES),
        ("item_feed", ITEM_MESSAGES),
    )
)


def summary_restatement(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the published summary metrics that change after both feeds are applied."""
    data = DataFolder(spark, data_dir)
    versions = apply_versions(data.versions, data.order_feed)
    changes = sales.summary_restatement(
        data.tables, versions, added_lines(data.item_feed), period
    )
    return cast_decimals_to_double(changes)


_RESTATED_EXPORT = build_export_sql(
    f"(SELECT * FROM {MERGED_VERSIONS} WHERE {IN_PERIOD} {DEDUP_CLAUSE})",
    f"(FROM order_items UNION ALL BY NAME FROM {ITEM_MESSAGES})",
)
SUMMARY_RESTATEMENT_SQL = f"""
SELECT channel, seller,
       coalesce(b.orders_count, 0) AS orders_before, coalesce(a.orders_count, 0) AS orders_after,
       coalesce(b.revenue_sum, 0)::DOUBLE AS revenue_before,
       coalesce(a.revenue_sum, 0)::DOUBLE AS revenue_after,
       coalesce(b.margin_sum, 0)::DOUBLE AS margin_before,
       coalesce(a.margin_sum, 0)::DOUBLE AS margin_after
FROM {build_summary_sql(EXPORT)} b FULL JOIN {build_summary_sql(_RESTATED_EXPORT)} a USING (channel, seller)
WHERE (a.orders_count, a.revenue_sum, a.margin_sum)
      IS DISTINCT FROM (b.orders_count, b.revenue_sum, b.margin_sum)"""


def archive_closed_orders(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Archive closed orders older than the period by month and return each version's location."""
    data = DataFolder(spark, data_dir)
    store = open_output_store(spark, output)
    if ORDERS.name not in store:
        with store.commit() as commit:
            commit.replace(ORDERS.name, data.versions)
            commit.replace(ORDER_ITEMS.name, data.items)
    archive.archive_closed_orders(store, period)

    def read_with_archives(table: Table, id_column: str) -> DataFrame:
        dfs = (
            store.read(archive.get_table_name(table, month)).select(
                *table.columns, F.lit(month).cast("date").alias("archive_month")
            )
            for month in (None, *archive.list_archived_months(store))
        )
        # Include the archive month in the join key so lines only match a version stored with them.
        join_key = F.struct(F.col(id_column).alias("id"), "archive_month")
        return reduce(DataFrame.union, dfs).withColumn("order_id", join_key)

    totals = with_totals(
        read_with_archives(ORDERS, "id"), read_with_archives(ORDER_ITEMS, "order_id")
    )
    location = (
        F.when(F.isnull("archive_month"), "live").otherwise("archive").alias("store")
    )
    return cast_decimals_to_double(
        totals.select(
            "id", "external_id", location, "archive_month", "items_count", "revenue_sum"
        )
    )


ARCHIVE_CLOSED_ORDERS_SQL = f"""
WITH closed AS (
    SELECT external_id, date_trunc('month', date)::DATE AS archive_month FROM {WINNERS}
    WHERE (delivered_at IS NOT NULL OR status = 'cancelled')
          AND external_id NOT IN (SELECT external_id FROM order_versions WHERE {IN_PERIOD}))
SELECT id, external_id, if(archive_month IS NULL, 'live', 'archive') AS store, archive_month,
       count(sku) AS items_count, coalesce(sum(revenue), 0)::DOUBLE AS revenue_sum
FROM order_versions LEFT JOIN closed USING (external_id) LEFT JOIN order_items ON order_id = id
GROUP BY ALL"""
