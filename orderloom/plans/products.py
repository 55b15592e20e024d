"""Product queries: profitability, price outliers and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.amounts import cast_decimals_to_double
from orderloom.model import Period
from orderloom.operators import baskets, products
from orderloom.operators.export import latest_order_lines, with_seller
from orderloom.plans.defaults import DEFAULT_PERIOD
from orderloom.plans.shared_sql import EXPORT, FULL_EXPORT, IN_PERIOD
from orderloom.sources.folder import DataFolder


def _get_winning_lines(data: DataFolder, period: Period | None = None) -> DataFrame:
    return latest_order_lines(data.versions, data.items, period)


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, margin and revenue share by product category and month."""
    return cast_decimals_to_double(
        products.compute_category_margin(
            _get_winning_lines(DataFolder(spark, data_dir))
        )
    )


CATEGORY_MARGIN_SQL = f"""
WITH lines AS (
    SELECT *, date_trunc('month', date)::DATE AS order_month,
           if(regexp_matches(sku, '^(TB|ST|CH|WD|DR|SH)-'), sku[:2], 'other') AS category
    FROM {FULL_EXPORT} WHERE sku IS NOT NULL)
SELECT order_month, category, count(DISTINCT order_id) AS orders_count, sum(qty)::BIGINT AS qty_sum,
       sum(revenue)::DOUBLE AS revenue_sum, sum(margin)::DOUBLE AS margin_sum,
       margin_sum / nullif(revenue_sum, 0) AS margin_rate,
       revenue_sum / nullif(sum(sum(revenue)) OVER (PARTITION BY order_month), 0) AS revenue_share
FROM lines GROUP BY order_month, category"""


def top_skus_per_seller(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, count: int = 5
) -> DataFrame:
    """Return the period's top `count` SKUs by margin for each channel and seller."""
    data = DataFolder(spark, data_dir)
    lines = with_seller(_get_winning_lines(data, period), data.sellers)
    return cast_decimals_to_double(products.top_skus_per_seller(lines, count))


TOP_SKUS_PER_SELLER_SQL = f"""
SELECT channel, seller,
       row_number() OVER (PARTITION BY channel, seller ORDER BY sum(margin) DESC, sku)::INT
           AS sku_rank,
       sku, sum(margin)::DOUBLE AS margin_sum, sum(qty)::BIGINT AS qty_sum,
       count(DISTINCT order_id) AS orders_count
FROM {EXPORT} WHERE seller IS NOT NULL AND sku IS NOT NULL
GROUP BY channel, seller, sku QUALIFY sku_rank <= 5"""


def sku_abc_classes(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Classify SKUs as A, B or C by their cumulative share of the period's revenue."""
    lines = _get_winning_lines(DataFolder(spark, data_dir), period)
    return cast_decimals_to_double(products.assign_abc_classes(lines))


SKU_ABC_CLASSES_SQL = f"""
WITH ranked AS (
    SELECT sku, earned, row_number() OVER best AS sku_rank, sum(earned) OVER best AS so_far,
           sum(earned) FILTER (earned > 0) OVER () AS overall
    FROM (SELECT sku, sum(revenue) AS earned FROM {EXPORT} WHERE sku IS NOT NULL GROUP BY sku)
    WINDOW best AS (ORDER BY earned DESC, sku))
SELECT sku, earned::DOUBLE AS revenue_sum, sku_rank,
       if(earned > 0, so_far::DOUBLE / overall, NULL) AS cumulative_share,
       CASE WHEN earned <= 0 THEN 'C' WHEN so_far - earned < overall * 0.80 THEN 'A'
            WHEN so_far - earned < overall * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""


def margin_change_drivers(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Decompose each SKU's period-over-period margin change into volume, price and cost effects."""
    lines = _get_winning_lines(DataFolder(spark, data_dir))
    return cast_decimals_to_double(products.compute_margin_bridge(lines, period))


MARGIN_CHANGE_DRIVERS_SQL = f"""
WITH sums AS (
    SELECT sku, {IN_PERIOD} AS recent, sum(qty) AS q, sum(revenue)::DOUBLE / sum(qty) AS p,
           sum(cost)::DOUBLE / sum(qty) AS c, sum(margin)::DOUBLE AS m
    FROM {FULL_EXPORT}
    WHERE qty > 0 AND date >= TIMESTAMP '2025-01-02' AND date < TIMESTAMP '2025-07-01'
    GROUP BY ALL)
SELECT sku, coalesce(a.m, 0) AS margin_previous, coalesce(b.m, 0) AS margin_current,
       coalesce((b.q - a.q) * (a.p - a.c), margin_current - margin_previous) AS volume_effect,
       coalesce((b.p - a.p) * b.q, 0) AS price_effect, coalesce((a.c - b.c) * b.q, 0) AS cost_effect
FROM (FROM sums WHERE NOT recent) a FULL JOIN (FROM sums WHERE recent) b USING (sku)"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines priced below half or above twice their SKU's median unit price."""
    return cast_decimals_to_double(
        products.price_outliers(_get_winning_lines(DataFolder(spark, data_dir)))
    )


PRICE_OUTLIERS_SQL = f"""
WITH sold AS (
    SELECT order_id, sku, qty, revenue, (revenue::DECIMAL(38, 2) * 100)::HUGEINT AS cents,
           cents / (qty * 100) AS unit_price
    FROM {FULL_EXPORT} WHERE qty > 0),
listed AS (
    SELECT sku, count(*) AS n, list({{cents: cents, qty: qty}} ORDER BY unit_price) AS prices
    FROM sold GROUP BY sku HAVING n >= 5),
middles AS (
    SELECT sku, a.cents * b.qty + b.cents * a.qty AS above, 2 * a.qty::HUGEINT * b.qty AS below
    FROM (SELECT sku, prices[(n + 1) // 2] AS a, prices[n // 2 + 1] AS b FROM listed))
SELECT order_id, sku, qty, revenue::DOUBLE AS revenue, unit_price,
       above / below / 100 AS median_price
FROM sold JOIN middles USING (sku)
WHERE 2 * cents * below < above * qty OR cents * below > 2 * above * qty"""


def sku_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKU pairs that co-occur in at least three orders, with confidence and lift."""
    return baskets.sku_pairs(_get_winning_lines(DataFolder(spark, data_dir)))


SKU_PAIRS_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS n
    FROM (SELECT DISTINCT order_id, sku FROM {FULL_EXPORT} WHERE sku IS NOT NULL))
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders, a.n AS orders_a, b.n AS orders_b,
       count(*) / a.n AS confidence,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.n * b.n) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.n, b.n HAVING count(*) >= 3"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent SKU itemsets with at least 0.1% support and at least five orders."""
    return baskets.find_frequent_itemsets(
        _get_winning_lines(DataFolder(spark, data_dir))
    )


FREQUENT_BASKETS_SQL = f"""
WITH RECURSIVE members AS (SELECT DISTINCT order_id, sku FROM {FULL_EXPORT} WHERE sku IS NOT NULL),
sized AS (SELECT *, (SELECT count(DISTINCT order_id) FROM members) AS n FROM members),
held(order_id, skus, n) AS (
    SELECT order_id, [sku], n FROM sized
    QUALIFY count(*) OVER (PARTITION BY sku) >= greatest(5, n / 1000)
    UNION ALL
    SELECT held.order_id, list_append(skus, sku), n
    FROM held JOIN members ON members.order_id = held.order_id AND sku > skus[-1]
    QUALIFY count(*) OVER (PARTITION BY skus, sku) >= greatest(5, n / 1000))
SELECT array_to_string(held.skus, '|') AS skus, len(held.skus)::INT AS set_size,
       count(*) AS orders_count, count(*) / n AS support
FROM held WHERE len(held.skus) >= 2 GROUP BY held.skus, n"""
