"""Queries for order funnel conversion and fulfilment times."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.amounts import cast_decimals_to_double
from orderloom.model import Period
from orderloom.operators import fulfilment, funnel
from orderloom.operators.export import with_seller, with_totals
from orderloom.operators.versions import get_winning_orders
from orderloom.plans.defaults import DEFAULT_PERIOD
from orderloom.plans.shared_sql import (
    FULL_EXPORT,
    IS_OPEN,
    STAGE_SUMS,
    WINNERS,
    build_conversions_sql,
    build_stages_sql,
)
from orderloom.sources.folder import DataFolder


def status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which statuses appear in the versions of each business key."""
    return funnel.status_matrix(DataFolder(spark, data_dir).versions)


STATUS_MATRIX_SQL = """
SELECT external_id, bool_or(status = 'created')::INT AS created,
       bool_or(status = 'paid')::INT AS paid, bool_or(status = 'prod_started')::INT AS prod_started,
       bool_or(status = 'shipped')::INT AS shipped, bool_or(status = 'delivered')::INT AS delivered,
       bool_or(status = 'cancelled')::INT AS cancelled
FROM order_versions GROUP BY external_id"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that reached each stage. Delivered orders count toward every stage."""
    return funnel.stage_counts(DataFolder(spark, data_dir).versions)


STAGE_COUNTS_SQL = f"SELECT {STAGE_SUMS} FROM {build_stages_sql('order_versions')}"


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates between consecutive stages and from the first stage to the last."""
    return funnel.conversion_funnel(DataFolder(spark, data_dir).versions)


CONVERSION_FUNNEL_SQL = f"""
SELECT stage, ratio FROM {build_conversions_sql("order_versions")} ORDER BY place"""


def funnel_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel stage counts per channel and seller."""
    data = DataFolder(spark, data_dir)
    return funnel.funnel_by_seller(data.versions, data.sellers)


FUNNEL_BY_SELLER_SQL = f"""
SELECT channel, seller_id, name AS seller, {STAGE_SUMS}, avg(delivered) AS delivered_ratio
FROM {build_stages_sql("order_versions")} JOIN {WINNERS} USING (external_id)
LEFT JOIN sellers ON sellers.id = seller_id GROUP BY ALL"""


def funnel_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage counts per weekly order cohort, with deliveries within 7, 14 and 30 days."""
    return funnel.funnel_by_cohort(DataFolder(spark, data_dir).versions)


FUNNEL_BY_COHORT_SQL = f"""
WITH starts AS (
    SELECT external_id, min(date) AS started, bool_or(status = 'cancelled') AS was_cancelled,
           min(delivered_at) FILTER (status = 'delivered') AS arrived
    FROM order_versions GROUP BY external_id)
SELECT date_trunc('week', started)::DATE AS cohort_week, {STAGE_SUMS},
       count(*) FILTER (was_cancelled) AS cancelled,
       count(*) FILTER (arrived <= started + INTERVAL 7 DAY) AS delivered_7d,
       count(*) FILTER (arrived <= started + INTERVAL 14 DAY) AS delivered_14d,
       count(*) FILTER (arrived <= started + INTERVAL 30 DAY) AS delivered_30d
FROM {build_stages_sql("order_versions")} JOIN starts USING (external_id) GROUP BY 1"""


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, p90 and maximum delivery lead time per channel and seller."""
    data = DataFolder(spark, data_dir)
    return fulfilment.delivery_lead_times(
        with_seller(get_winning_orders(data.versions), data.sellers)
    )


DELIVERY_LEAD_TIMES_SQL = f"""
WITH leads AS (
    SELECT channel, name AS seller, count(*) AS n,
           list_sort(list(epoch(delivered_at - date) / 3600)) AS took
    FROM {WINNERS} JOIN sellers ON sellers.id = seller_id WHERE delivered_at >= date GROUP BY ALL)
SELECT channel, seller, n AS delivery_count, list_avg(took) AS mean_hours,
       took[(n + 1) // 2] AS p50_hours, took[(9 * n + 9) // 10] AS p90_hours, took[n] AS max_hours
FROM leads"""


def open_order_aging(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate open orders and their revenue by seller, stage and time since the last update."""
    data = DataFolder(spark, data_dir)
    totals = with_totals(get_winning_orders(data.versions), data.items)
    return cast_decimals_to_double(fulfilment.open_order_aging(totals, period.as_of))


OPEN_ORDER_AGING_SQL = f"""
SELECT seller_id, status,
       CASE WHEN updated_at > TIMESTAMP '2025-06-24' THEN 'under_7d'
            WHEN updated_at > TIMESTAMP '2025-06-01' THEN 'under_30d' ELSE 'older' END AS age_band,
       count(DISTINCT order_id) AS orders_count, coalesce(sum(revenue), 0)::DOUBLE AS revenue_sum,
       min(updated_at) AS oldest_update
FROM {FULL_EXPORT} WHERE delivered_at IS NULL AND {IS_OPEN} GROUP BY ALL"""


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders opened, closed and still open at end of day, per channel and day."""
    return fulfilment.daily_backlog(
        get_winning_orders(DataFolder(spark, data_dir).versions)
    )


DAILY_BACKLOG_SQL = f"""
WITH lives AS (
    SELECT channel, date, coalesce(delivered_at, if(status = 'cancelled', updated_at, NULL)) AS done
    FROM {WINNERS}),
moves AS (
    SELECT channel, date::DATE AS backlog_day, 1 AS step FROM lives
    UNION ALL SELECT channel, greatest(date, done)::DATE, -1 FROM lives WHERE done IS NOT NULL),
calendar AS (
    SELECT channel,
           unnest(generate_series(min(backlog_day), max(backlog_day), INTERVAL 1 DAY))::DATE
               AS backlog_day
    FROM moves GROUP BY channel)
SELECT channel, backlog_day, count(*) FILTER (step = 1) AS opened,
       count(*) FILTER (step = -1) AS closed,
       sum(sum(step)) OVER (PARTITION BY channel ORDER BY backlog_day)::BIGINT AS open_at_end
FROM calendar LEFT JOIN moves USING (channel, backlog_day) GROUP BY channel, backlog_day"""
