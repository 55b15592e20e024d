"""Queries over order versions: deduplication, state history, conflicts and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.amounts import cast_decimals_to_double
from orderloom.model import Period
from orderloom.operators import history, identity, versions
from orderloom.plans.defaults import DEFAULT_PERIOD, open_output_store
from orderloom.plans.shared_sql import (
    DEDUP_CLAUSE,
    FULL_EXPORT,
    PERIOD_WINNERS,
    PRECEDENCE,
    WINNERS,
)
from orderloom.sources.folder import DataFolder


def rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each order's versions by precedence, to show why the winning version is selected."""
    return versions.rank_versions(DataFolder(spark, data_dir).versions)


RANK_VERSIONS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY {PRECEDENCE}) AS rn
FROM order_versions"""


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the full history to one winning version per business key."""
    return versions.get_winning_versions(DataFolder(spark, data_dir).versions)


DEDUP_ORDERS_SQL = f"SELECT * FROM {WINNERS}"


def order_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each order's states with their validity intervals, for point-in-time lookups."""
    states = history.order_history(DataFolder(spark, data_dir).versions)
    return open_output_store(spark, output).publish("order_history", states)


ORDER_HISTORY_SQL = """
WITH marked AS (
    SELECT *, (status, channel, seller_id) IS DISTINCT FROM lag((status, channel, seller_id))
              OVER (PARTITION BY external_id ORDER BY updated_at, id) AS starts
    FROM order_versions),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY external_id ORDER BY updated_at, id)
              AS state_no
    FROM marked),
states AS (
    SELECT external_id, state_no, status, channel, seller_id,
           first(id ORDER BY updated_at, id) AS first_id, count(*) AS version_count,
           min(updated_at) AS valid_from
    FROM numbered GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY external_id ORDER BY state_no) AS valid_to
FROM states"""


def monthly_order_states(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, months: int = 6
) -> DataFrame:
    """Count orders by channel and status as of the first day of each recent month."""
    snapshot_times = [month.as_of for month in period.at_month_starts(months)]
    states = history.states_as_of(
        history.order_history(DataFolder(spark, data_dir).versions), snapshot_times
    )
    return states.groupBy("as_of", "channel", "status").agg(
        F.count("*").alias("orders_count")
    )


MONTHLY_ORDER_STATES_SQL = """
WITH latest AS (
    SELECT *
    FROM generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) t(as_of)
    JOIN order_versions ON updated_at <= as_of
    QUALIFY row_number()
            OVER (PARTITION BY as_of, external_id ORDER BY updated_at DESC, id DESC) = 1)
SELECT as_of, channel, status, count(*) AS orders_count FROM latest GROUP BY ALL"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean elapsed hours of each order status transition."""
    return history.status_transitions(DataFolder(spark, data_dir).versions)


STATUS_TRANSITIONS_SQL = """
WITH steps AS (
    SELECT external_id, lag(status) OVER by_update AS from_status, status AS to_status,
           epoch(updated_at - lag(updated_at) OVER by_update) / 3600 AS gap
    FROM order_versions WINDOW by_update AS (PARTITION BY external_id ORDER BY updated_at, id))
SELECT from_status, to_status, count(*) AS transition_count,
       count(DISTINCT external_id) AS key_count, avg(gap) AS mean_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS from_share
FROM steps WHERE from_status IS NOT NULL GROUP BY from_status, to_status"""


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys where deduplication hides a conflict between versions."""
    return history.version_conflicts(DataFolder(spark, data_dir).versions)


VERSION_CONFLICTS_SQL = f"""
SELECT external_id, w.id AS winner_id, count(*) AS version_count,
       count(DISTINCT v.date) AS date_count, count(DISTINCT v.channel) AS channel_count,
       count(DISTINCT v.seller_id) + bool_or(v.seller_id IS NULL)::INT AS seller_count,
       count(*) FILTER (v.id <> w.id AND v.delivered_at IS NOT DISTINCT FROM w.delivered_at
                        AND (v.delivered_at IS NOT NULL OR v.updated_at = w.updated_at))
           AS tied_count,
       count(*) FILTER (v.updated_at > w.updated_at AND v.status <> w.status) AS newer_count
FROM order_versions v JOIN {WINNERS} w USING (external_id)
GROUP BY ALL
HAVING greatest(date_count, channel_count, seller_count) > 1 OR tied_count + newer_count > 0"""


def version_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items added, removed or changed between the second-ranked and winning versions."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(history.diff_order_items(data.versions, data.items))


VERSION_ITEM_CHANGES_SQL = f"""
WITH baskets AS (
    SELECT external_id, rn, sku, sum(qty)::BIGINT AS qty, sum(revenue) AS revenue
    FROM ({RANK_VERSIONS_SQL} QUALIFY count(*) OVER (PARTITION BY external_id) > 1)
    JOIN order_items ON order_id = id GROUP BY ALL)
SELECT external_id, sku,
       CASE WHEN o.qty IS NULL THEN 'added' WHEN n.qty IS NULL THEN 'removed' ELSE 'changed' END
           AS outcome,
       o.qty AS old_qty, n.qty AS new_qty,
       o.revenue::DOUBLE AS old_revenue, n.revenue::DOUBLE AS new_revenue
FROM (FROM baskets WHERE rn = 2) o FULL JOIN (FROM baskets WHERE rn = 1) n USING (external_id, sku)
WHERE o.qty IS DISTINCT FROM n.qty OR o.revenue IS DISTINCT FROM n.revenue"""


def export_rollover(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    moved_days: int = 30,
) -> DataFrame:
    """Return orders dropped or replaced in the export when its period advances by `moved_days`."""
    data = DataFolder(spark, data_dir)
    changes = history.get_export_rollover_changes(
        data.versions, data.items, period.earlier(moved_days), period
    )
    return cast_decimals_to_double(changes)


EXPORT_ROLLOVER_SQL = f"""
WITH margins AS (
    SELECT id, coalesce(sum(revenue) - sum(cost), 0)::DOUBLE AS margin
    FROM order_versions LEFT JOIN order_items ON order_id = id GROUP BY id)
SELECT external_id, if(n.id IS NULL, 'dropped', 'replaced') AS outcome,
       o.id AS old_order_id, n.id AS new_order_id, om.margin AS old_margin, nm.margin AS new_margin
FROM (SELECT * FROM order_versions WHERE date >= TIMESTAMP '2025-03-03' {DEDUP_CLAUSE}) o
LEFT JOIN {PERIOD_WINNERS} n USING (external_id)
JOIN margins om ON om.id = o.id LEFT JOIN margins nm ON nm.id = n.id
WHERE o.id IS DISTINCT FROM n.id"""


def reentered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders with different keys: same seller and items within an hour."""
    data = DataFolder(spark, data_dir)
    orders = versions.get_winning_orders(data.versions)
    return cast_decimals_to_double(identity.reentered_orders(orders, data.items))


REENTERED_ORDERS_SQL = f"""
WITH baskets AS (
    SELECT order_id, external_id, date, seller_id, sum(revenue) AS revenue_sum,
           list((sku, qty, revenue) ORDER BY sku, qty, revenue) AS basket
    FROM {FULL_EXPORT} WHERE sku IS NOT NULL AND seller_id IS NOT NULL GROUP BY ALL)
SELECT order_id, external_id, lag(order_id) OVER alike AS earlier_order_id,
       lag(external_id) OVER alike AS earlier_external_id,
       floor(epoch(date - lag(date) OVER alike))::BIGINT AS gap_seconds,
       revenue_sum::DOUBLE AS revenue_sum
FROM baskets WINDOW alike AS (PARTITION BY seller_id, basket ORDER BY date, order_id)
QUALIFY epoch(date - lag(date) OVER alike) <= 3600"""


def order_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate orders, linked transitively by normalized key or re-entry."""
    data = DataFolder(spark, data_dir)
    return identity.build_identity_clusters(
        versions.get_winning_orders(data.versions), data.items
    )


ORDER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE spelled AS (
    SELECT id, external_id, translate(trim(external_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling
    FROM {WINNERS}),
links AS (
    SELECT x.id AS a, y.id AS b FROM spelled x JOIN spelled y USING (spelling)
    UNION SELECT order_id, earlier_order_id FROM ({REENTERED_ORDERS_SQL})),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(a, b) AS (FROM edges UNION SELECT reach.a, edges.b FROM reach JOIN edges ON edges.a = reach.b)
SELECT id AS order_id, external_id, min(b) AS cluster_id, count(*) AS cluster_size
FROM spelled JOIN reach ON a = id GROUP BY ALL"""
