"""Data quality queries for the export and the raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.amounts import cast_decimals_to_double
from orderloom.model import Period
from orderloom.operators import integrity, quality
from orderloom.operators.export import (
    left_join_order_lines,
    latest_orders_with_seller,
    prune_items_to_period,
    latest_order_lines,
    latest_order_totals,
    with_totals,
)
from orderloom.plans.defaults import DEFAULT_PERIOD, open_output_store
from orderloom.plans.shared_sql import EXPORT, ORDER_COLUMNS
from orderloom.sources.folder import DataFolder


def _get_orders_and_items(
    data: DataFolder, period: Period
) -> tuple[DataFrame, DataFrame]:
    return latest_orders_with_seller(data.tables, period), prune_items_to_period(
        data.versions, data.items, period
    )


def check_qty(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return exported lines with a quantity of zero or less."""
    data = DataFolder(spark, data_dir)
    lines = latest_order_lines(data.versions, data.items, period)
    return quality.BAD_QUANTITY.failing_rows(lines)


CHECK_QTY_SQL = (
    f"SELECT order_id, external_id, sku, qty, status FROM {EXPORT} WHERE qty <= 0"
)


def check_margin(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return exported lines that were sold below cost."""
    data = DataFolder(spark, data_dir)
    lines = latest_order_lines(data.versions, data.items, period)
    return cast_decimals_to_double(quality.SOLD_BELOW_COST.failing_rows(lines))


CHECK_MARGIN_SQL = f"""
SELECT order_id, external_id, sku, revenue::DOUBLE AS revenue, cost::DOUBLE AS cost,
       margin::DOUBLE AS margin, status
FROM {EXPORT} e WHERE e.margin < 0"""


def check_missing_refs(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return export rows with an unknown seller or a missing channel."""
    export = left_join_order_lines(
        *_get_orders_and_items(DataFolder(spark, data_dir), period)
    )
    return quality.MISSING_REFERENCE.failing_rows(export)


CHECK_MISSING_REFS_SQL = f"""
SELECT order_id, external_id, seller, channel, status
FROM {EXPORT} WHERE seller IS NULL OR channel = ''"""


def check_repeated_keys(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return business keys that appear in more than one export row, i.e. multi-line orders."""
    data = DataFolder(spark, data_dir)
    totals = latest_order_totals(data.versions, data.items, period)
    return quality.REPEATED_KEY.failing_keys(totals)


CHECK_REPEATED_KEYS_SQL = f"""
SELECT external_id, count(*) AS cnt FROM {EXPORT} GROUP BY 1 HAVING cnt > 1 ORDER BY 1"""


def issue_log(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Publish the issues from all export checks as one table, labelled by check name."""
    orders, items = _get_orders_and_items(DataFolder(spark, data_dir), period)
    issues = quality.issue_log(
        left_join_order_lines(orders, items), with_totals(orders, items)
    )
    return cast_decimals_to_double(
        open_output_store(spark, output).publish("issue_log", issues)
    )


ISSUE_LOG_SQL = f"""
SELECT check_name, order_id, external_id, sku, qty, revenue, cost, margin, seller, channel, status,
       cnt
FROM (SELECT 'qty_le_0' AS check_name, * FROM ({CHECK_QTY_SQL})
      UNION ALL BY NAME SELECT 'margin_lt_0' AS check_name, * FROM ({CHECK_MARGIN_SQL})
      UNION ALL BY NAME SELECT 'missing_refs' AS check_name, * FROM ({CHECK_MISSING_REFS_SQL})
      UNION ALL BY NAME
      SELECT 'duplicate_external_ids' AS check_name, * FROM ({CHECK_REPEATED_KEYS_SQL}))"""


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    checks: Sequence[quality.Check] = quality.EXPORT_CHECKS,
) -> DataFrame:
    """Return the issue count for each export check and whether the report passes."""
    return quality.quality_gate(
        *_get_orders_and_items(DataFolder(spark, data_dir), period), checks
    )


QUALITY_GATE_SQL = f"""
SELECT check_name, count(external_id) AS issues, sum(issues) OVER ()::BIGINT AS total_issues,
       total_issues = 0 AS passed
FROM unnest(['qty_le_0', 'margin_lt_0', 'missing_refs', 'duplicate_external_ids'])
     AS listed(check_name)
LEFT JOIN ({ISSUE_LOG_SQL}) USING (check_name) GROUP BY check_name"""


def check_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business keys that have multiple versions before deduplication."""
    return integrity.find_duplicate_keys(
        DataFolder(spark, data_dir).versions, "external_id"
    )


CHECK_DUPLICATE_ORDERS_SQL = """
SELECT external_id, count(*) AS cnt FROM order_versions GROUP BY 1 HAVING cnt > 1"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions referencing an unknown seller and lines referencing an unknown order."""
    return integrity.find_foreign_key_violations(DataFolder(spark, data_dir).tables)


CHECK_FOREIGN_KEY_SQL = """
SELECT 'orders' AS table_name, id AS order_id, seller_id AS missing_id, NULL AS sku
FROM order_versions WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT id FROM sellers)
UNION ALL
SELECT 'order_items', order_id, order_id, sku
FROM order_items WHERE order_id NOT IN (SELECT id FROM order_versions)"""


def check_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions whose status, channel or timestamps distort deduplication or the funnel."""
    return integrity.find_lifecycle_violations(DataFolder(spark, data_dir).versions)


CHECK_LIFECYCLE_SQL = """
SELECT id, external_id, fault
FROM (SELECT id, external_id,
             status NOT IN ('created', 'paid', 'prod_started', 'shipped', 'delivered', 'cancelled')
                 AS unknown_status,
             channel NOT IN ('site', 'ozon', 'b24') AS unknown_channel,
             status = 'delivered' AND delivered_at IS NULL AS delivered_without_time,
             status <> 'delivered' AND delivered_at IS NOT NULL AS time_without_delivered,
             delivered_at < date AS delivered_before_date,
             updated_at < date AS updated_before_date
      FROM order_versions)
UNPIVOT (shown FOR fault IN (COLUMNS(* EXCLUDE (id, external_id))))
WHERE shown"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every loaded column with null, empty, distinct and most frequent value counts."""
    data = DataFolder(spark, data_dir)
    return integrity.profile_tables(
        {
            "sellers": data.sellers,
            "order_versions": data.versions,
            "order_items": data.items,
        }
    )


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count,
           count(*) FILTER ({column}::VARCHAR = '') AS empty_count,
           count(DISTINCT {column}) AS distinct_count,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count
    FROM {table}"""
    for table, columns in {
        "sellers": "id, name",
        "order_versions": ORDER_COLUMNS,
        "order_items": "order_id, sku, qty, revenue, cost",
    }.items()
    for column in columns.split(", ")
)
