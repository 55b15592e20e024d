"""Queries that run a streaming job over all available data and return its output table.

A later call with the same `output` resumes from the checkpoint and reads only new data. If `every`
is set to a trigger interval, the job keeps running until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.amounts import cast_decimals_to_double
from orderloom.jobs.merge import CURRENT_ORDERS
from orderloom.model import ITEM_FEED, ORDER_FEED, ORDER_ITEMS, ORDERS, Period
from orderloom.plans.defaults import DEFAULT_PERIOD, resolve_output_folder
from orderloom.plans.delivery_sql import build_validated_records_sql
from orderloom.plans.shared_sql import (
    DEDUP_CLAUSE,
    FEED_VERSIONS,
    IN_PERIOD,
    IS_OPEN,
    ITEM_MESSAGES,
    ORDER_COLUMNS,
    ORDER_MESSAGES,
    build_conversions_sql,
    build_export_sql,
    build_summary_sql,
)
from orderloom.sources.folder import DataFolder
from orderloom.sources.store import TableStore
from orderloom.streaming import activity, alerts, ingest, lines, summary


def stream_order_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest deduplicated order messages, quarantine incomplete ones, and union both tables."""
    data = DataFolder(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    ingest.ingest_messages(
        data.feed_stream(ORDER_FEED), ORDER_FEED, output_dir, every
    ).awaitTermination()
    store = TableStore(spark, output_dir)
    rejected = store.read(ORDER_FEED.quarantine)
    return rejected.unionByName(store.read(ORDER_FEED.name), allowMissingColumns=True)


STREAM_ORDER_INGEST_SQL = """
SELECT DISTINCT *,
       nullif(concat_ws(',', if(id IS NULL, 'id', NULL),
                        if(external_id IS NULL, 'external_id', NULL),
                        if(date IS NULL, 'date', NULL), if(channel IS NULL, 'channel', NULL),
                        if(status IS NULL, 'status', NULL),
                        if(updated_at IS NULL, 'updated_at', NULL)), '') AS missing_columns
FROM order_feed"""


def stream_csv_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load each order line file once as it arrives and return per-file load statistics."""
    data = DataFolder(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    ingest.load_item_files(
        data.csv_stream(ORDER_ITEMS), output_dir, every
    ).awaitTermination()
    return cast_decimals_to_double(
        TableStore(spark, output_dir).read(ingest.LOADED_FILES)
    )


STREAM_CSV_LOAD_SQL = f"""
SELECT file_name, count(*) FILTER (verdict = 'accepted') AS accepted_count,
       count(*) FILTER (verdict <> 'accepted') AS rejected_count,
       coalesce(sum(revenue) FILTER (verdict = 'accepted'), 0)::DOUBLE AS revenue_sum
FROM (SELECT DISTINCT file_name FROM order_items_csv)
LEFT JOIN {build_validated_records_sql(ORDER_ITEMS)} USING (file_name) GROUP BY file_name"""


def stream_current_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each order's current version, handling late-arriving versions and corrections."""
    data = DataFolder(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    ingest.track_current_orders(
        data.feed_stream(ORDER_FEED), output_dir, every
    ).awaitTermination()
    return (
        TableStore(spark, output_dir)
        .read(CURRENT_ORDERS)
        .select(*ORDERS.columns, "msg_id")
    )


STREAM_CURRENT_ORDERS_SQL = (
    f"SELECT {ORDER_COLUMNS}, msg_id FROM {FEED_VERSIONS} {DEDUP_CLAUSE}"
)


def stream_funnel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the conversion funnel from the order feed."""
    data = DataFolder(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    activity.track_funnel(
        data.feed_stream(ORDER_FEED), output_dir, every
    ).awaitTermination()
    return TableStore(spark, output_dir).read(activity.FUNNEL)


STREAM_FUNNEL_SQL = (
    f"SELECT * EXCLUDE (place) FROM {build_conversions_sql(ORDER_MESSAGES)}"
)


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts of order updates and late arrivals per hour and channel."""
    data = DataFolder(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    activity.track_hourly_activity(
        data.feed_stream(ORDER_FEED), output_dir, every
    ).awaitTermination()
    return TableStore(spark, output_dir).read(activity.HOURLY_ACTIVITY)


STREAM_HOURLY_ACTIVITY_SQL = f"""
SELECT date_trunc('hour', updated_at) AS hour_start, channel, count(*) AS message_count,
       count(DISTINCT external_id) AS key_count, count(*) FILTER (status = 'created') AS created,
       count(*) FILTER (status = 'delivered') AS delivered,
       count(*) FILTER (status = 'cancelled') AS cancelled,
       count(*) FILTER (sent_at > updated_at + INTERVAL 1 HOUR) AS late_count
FROM {ORDER_MESSAGES} GROUP BY ALL"""


def stream_line_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert on SKUs with repeated quantity or margin violations in a 24-hour sliding window."""
    data = DataFolder(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    alerts.alert_on_faulty_lines(
        data.feed_stream(ITEM_FEED), output_dir, every
    ).awaitTermination()
    return TableStore(spark, output_dir).read(alerts.LINE_ALERTS)


STREAM_LINE_ALERTS_SQL = f"""
SELECT span_start, sku, count(*) AS items_count, count(*) FILTER (qty <= 0) AS qty_le_0,
       count(*) FILTER (revenue < cost) AS margin_lt_0,
       count(*) FILTER (qty <= 0 OR revenue < cost) AS faulty_count
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(unnest([0, 6, 12, 18]))
                AS span_start
      FROM {ITEM_MESSAGES})
GROUP BY ALL HAVING faulty_count >= 2"""


def stream_stalled_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert when an open order receives no new messages for 48 hours."""
    data = DataFolder(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    alerts.alert_on_stalled_orders(
        data.feed_stream(ORDER_FEED), output_dir, every
    ).awaitTermination()
    stalled = TableStore(spark, output_dir).read(alerts.STALLED_ORDERS)
    return stalled.select("msg_id", "external_id", "status", "deadline", "resumed_at")


STREAM_STALLED_ORDERS_SQL = f"""
SELECT msg_id, external_id, status, sent_at + INTERVAL 48 HOUR AS deadline,
       lead(sent_at) OVER (PARTITION BY external_id ORDER BY sent_at, msg_id) AS resumed_at
FROM {ORDER_MESSAGES}
QUALIFY {IS_OPEN} AND (resumed_at IS NULL OR resumed_at > deadline)
        AND deadline < max(sent_at) OVER ()"""


def stream_order_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Left join streamed lines to orders sent within an hour of them, keeping unmatched lines."""
    data = DataFolder(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    feeds = data.feed_stream(ORDER_FEED), data.feed_stream(ITEM_FEED)
    lines.match_order_lines(*feeds, data.sellers, output_dir, every).awaitTermination()
    return cast_decimals_to_double(
        TableStore(spark, output_dir).read(lines.MATCHED_LINES)
    )


STREAM_ORDER_LINES_SQL = f"""
SELECT i.msg_id AS item_msg_id, o.msg_id AS order_msg_id, order_id, external_id, channel,
       name AS seller, status, sku, qty, revenue::DOUBLE AS revenue,
       (i.revenue::DECIMAL(38, 2) - cost)::DOUBLE AS margin
FROM {ITEM_MESSAGES} i
LEFT JOIN {ORDER_MESSAGES} o ON o.id = order_id AND abs(epoch(i.sent_at - o.sent_at)) <= 3600
LEFT JOIN sellers ON sellers.id = seller_id"""


def stream_sales_summary(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the sales summary from the order and item feeds, retracting superseded versions."""
    data = DataFolder(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    feeds = data.feed_stream(ORDER_FEED), data.feed_stream(ITEM_FEED)
    summary.track_sales_summary(
        *feeds, data.sellers, period, output_dir, every
    ).awaitTermination()
    return cast_decimals_to_double(TableStore(spark, output_dir).read(summary.SUMMARY))


_FEED_EXPORT = build_export_sql(
    f"(SELECT * FROM {FEED_VERSIONS} WHERE {IN_PERIOD} {DEDUP_CLAUSE})", ITEM_MESSAGES
)
STREAM_SALES_SUMMARY_SQL = f"""
SELECT channel, seller, COLUMNS('_sum$')::DOUBLE, items_count, orders_count
FROM {build_summary_sql(_FEED_EXPORT)}"""
