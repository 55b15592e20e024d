"""Sales queries: the order export, summaries and trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.amounts import cast_decimals_to_double, ratio
from orderloom.model import Period
from orderloom.operators import export, sales
from orderloom.operators.export import order_totals_with_seller, with_totals
from orderloom.operators.versions import get_winning_orders
from orderloom.plans.defaults import DEFAULT_PERIOD, open_output_store
from orderloom.plans.shared_sql import (
    EXPORT,
    FULL_EXPORT,
    IN_PERIOD,
    PERIOD_WINNERS,
    build_summary_sql,
)
from orderloom.scaling.scratch import materialize_shuffles
from orderloom.sources.folder import DataFolder


def order_export(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Publish lines of the period's deduplicated orders with seller and margin, sorted by date."""
    export_df = export.order_export(DataFolder(spark, data_dir).tables, period)
    sorted_df = materialize_shuffles(export.sort_export(export_df))
    open_output_store(spark, output).publish("export", sorted_df)
    return cast_decimals_to_double(sorted_df)


ORDER_EXPORT_SQL = f"""
SELECT order_id, date, channel, seller, external_id, sku, qty, revenue::DOUBLE AS revenue,
       cost::DOUBLE AS cost, margin::DOUBLE AS margin, status
FROM {EXPORT} ORDER BY date, order_id, sku"""


def sales_summary(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate the period's revenue, cost, margin, lines and orders by channel and seller."""
    totals = order_totals_with_seller(DataFolder(spark, data_dir).tables, period)
    return cast_decimals_to_double(sales.sales_summary(totals))


SALES_SUMMARY_SQL = f"""
SELECT channel, seller, COLUMNS('_sum$')::DOUBLE, items_count, orders_count
FROM {build_summary_sql(EXPORT)} ORDER BY channel, seller"""


def channel_margin(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the period's margin by channel, in descending order of margin."""
    data = DataFolder(spark, data_dir)
    totals = export.latest_order_totals(data.versions, data.items, period)
    return cast_decimals_to_double(sales.channel_margin(totals))


CHANNEL_MARGIN_SQL = f"""
SELECT channel, coalesce(sum(margin), 0)::DOUBLE AS margin
FROM {EXPORT} GROUP BY channel ORDER BY 2 DESC, 1"""


def sales_rollup(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the summary with unknown sellers, channel and seller subtotals, and a grand total."""
    totals = order_totals_with_seller(DataFolder(spark, data_dir).tables, period)
    return cast_decimals_to_double(sales.sales_rollup(totals))


SALES_ROLLUP_SQL = f"""
SELECT ['channel_seller', 'channel', 'seller', 'total'][grouping(channel, seller) + 1] AS grain,
       channel, seller, coalesce(sum(revenue), 0)::DOUBLE AS revenue_sum,
       coalesce(sum(cost), 0)::DOUBLE AS cost_sum, coalesce(sum(margin), 0)::DOUBLE AS margin_sum,
       count(sku) AS items_count, count(DISTINCT order_id) AS orders_count,
       margin_sum / nullif(revenue_sum, 0) AS margin_rate
FROM {EXPORT} GROUP BY CUBE (channel, seller)"""


def order_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one row per order with seller, size, revenue and margin for downstream reports."""
    totals = order_totals_with_seller(
        DataFolder(spark, data_dir).tables, sku_count=F.count_distinct("sku")
    )
    output_df = totals.select(
        *("order_id", "external_id", "date", "channel", "seller", "status"),
        *("items_count", "sku_count", "qty_sum", "revenue_sum", "margin_sum"),
        ratio("margin_sum", "revenue_sum").alias("margin_rate"),
    )
    return cast_decimals_to_double(
        open_output_store(spark, output).publish("order_totals", output_df)
    )


ORDER_TOTALS_SQL = f"""
SELECT order_id, external_id, date, channel, seller, status, count(sku) AS items_count,
       count(DISTINCT sku) AS sku_count, coalesce(sum(qty), 0)::BIGINT AS qty_sum,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue_sum,
       coalesce(sum(margin), 0)::DOUBLE AS margin_sum,
       margin_sum / nullif(revenue_sum, 0) AS margin_rate
FROM {FULL_EXPORT} GROUP BY 1, 2, 3, 4, 5, 6"""


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per channel, with rolling 7-day revenue and month-to-date margin."""
    data = DataFolder(spark, data_dir)
    totals = with_totals(get_winning_orders(data.versions), data.items)
    return cast_decimals_to_double(sales.daily_sales_trend(totals))


DAILY_SALES_TREND_SQL = f"""
WITH sold AS (SELECT *, date::DATE AS order_day FROM {FULL_EXPORT}),
calendar AS (
    SELECT channel,
           unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE
               AS order_day
    FROM sold GROUP BY channel),
daily AS (
    SELECT channel, order_day, count(DISTINCT order_id) AS orders_count,
           coalesce(sum(revenue), 0) AS revenue, coalesce(sum(margin), 0) AS margin
    FROM calendar LEFT JOIN sold USING (channel, order_day) GROUP BY ALL)
SELECT channel, order_day, orders_count, revenue::DOUBLE AS revenue_sum,
       margin::DOUBLE AS margin_sum,
       sum(revenue) OVER (PARTITION BY channel ORDER BY order_day
                          RANGE INTERVAL 6 DAY PRECEDING)::DOUBLE AS revenue_7d,
       sum(margin) OVER (PARTITION BY channel, date_trunc('month', order_day)
                         ORDER BY order_day)::DOUBLE AS margin_mtd
FROM daily"""


def period_comparison(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return period-over-period order counts, margin and margin growth by channel and seller."""
    totals = order_totals_with_seller(DataFolder(spark, data_dir).tables)
    return cast_decimals_to_double(sales.period_comparison(totals, period))


PERIOD_COMPARISON_SQL = f"""
WITH sums AS (
    SELECT channel, seller, count(DISTINCT order_id) FILTER ({IN_PERIOD}) AS orders_current,
           count(DISTINCT order_id) FILTER (NOT {IN_PERIOD}) AS orders_previous,
           coalesce(sum(margin) FILTER ({IN_PERIOD}), 0) AS recent,
           coalesce(sum(margin) FILTER (NOT {IN_PERIOD}), 0) AS earlier
    FROM {FULL_EXPORT}
    WHERE seller IS NOT NULL AND date >= TIMESTAMP '2025-01-02' AND date < TIMESTAMP '2025-07-01'
    GROUP BY ALL)
SELECT channel, seller, orders_current, orders_previous, recent::DOUBLE AS margin_current,
       earlier::DOUBLE AS margin_previous,
       (recent - earlier)::DOUBLE / nullif(abs(earlier), 0) AS margin_growth,
       rank() OVER (PARTITION BY channel ORDER BY recent DESC) AS margin_rank
FROM sums"""


def seller_scorecard(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the period's cancellations and invalid lines per seller to find sellers to review."""
    return cast_decimals_to_double(
        sales.seller_scorecard(DataFolder(spark, data_dir).tables, period)
    )


SELLER_SCORECARD_SQL = f"""
SELECT s.id AS seller_id, s.name AS seller, count(DISTINCT order_id) AS orders_count,
       count(DISTINCT order_id) FILTER (status = 'cancelled') AS cancelled_count,
       count(sku) AS items_count, count(*) FILTER (qty <= 0) AS qty_le_0,
       count(*) FILTER (margin < 0) AS margin_lt_0,
       coalesce(sum(-margin) FILTER (margin < 0), 0)::DOUBLE AS loss_sum,
       count(*) FILTER (qty <= 0 OR margin < 0) / nullif(count(sku), 0) AS fault_rate
FROM sellers s LEFT JOIN {EXPORT} e ON e.seller_id = s.id GROUP BY 1, 2"""


def margin_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile raw order lines with the report's totals, grouping excluded lines by reason."""
    return cast_decimals_to_double(
        sales.margin_reconciliation(DataFolder(spark, data_dir).tables, period)
    )


MARGIN_RECONCILIATION_SQL = f"""
WITH traced AS (
    SELECT revenue, cost,
           CASE WHEN v.id IS NULL THEN 'no_order'
                WHEN NOT {IN_PERIOD} THEN 'before_period'
                WHEN v.id NOT IN (SELECT id FROM {PERIOD_WINNERS}) THEN 'superseded'
                WHEN s.id IS NULL THEN 'unknown_seller' ELSE 'in_summary' END AS destination
    FROM order_items LEFT JOIN order_versions v ON v.id = order_id
    LEFT JOIN sellers s ON s.id = seller_id)
SELECT destination, count(revenue) AS items_count, coalesce(sum(revenue), 0)::DOUBLE AS revenue_sum,
       coalesce(sum(revenue) - sum(cost), 0)::DOUBLE AS margin_sum
FROM unnest(['no_order', 'before_period', 'superseded', 'unknown_seller', 'in_summary'])
     AS listed(destination)
LEFT JOIN traced USING (destination) GROUP BY destination"""
