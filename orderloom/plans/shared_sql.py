"""DuckDB SQL fragments shared by multiple named queries."""

PRECEDENCE = "delivered_at IS NULL, coalesce(delivered_at, updated_at) DESC, id"
DEDUP_CLAUSE = (
    f"QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY {PRECEDENCE}) = 1"
)
IN_PERIOD = "date >= TIMESTAMP '2025-04-02'"
IS_OPEN = "status IN ('created', 'paid', 'prod_started', 'shipped')"

WINNERS = f"(SELECT * FROM order_versions {DEDUP_CLAUSE})"
PERIOD_WINNERS = f"(SELECT * FROM order_versions WHERE {IN_PERIOD} {DEDUP_CLAUSE})"


def build_export_sql(orders: str, items: str = "order_items") -> str:
    """Build the export subquery by left joining deduplicated orders to items and sellers."""
    return f"""(
        SELECT w.id AS order_id, w.* EXCLUDE (id), s.name AS seller,
               i.sku, i.qty, i.revenue, i.cost, i.revenue::DECIMAL(38, 2) - i.cost AS margin
        FROM {orders} w
        LEFT JOIN {items} i ON i.order_id = w.id
        LEFT JOIN sellers s ON s.id = w.seller_id)"""


def build_summary_sql(export: str) -> str:
    """Build a subquery that aggregates export rows by channel and seller."""
    return f"""(
        SELECT channel, seller, coalesce(sum(revenue), 0) AS revenue_sum,
               coalesce(sum(cost), 0) AS cost_sum, coalesce(sum(margin), 0) AS margin_sum,
               count(sku) AS items_count, count(DISTINCT order_id) AS orders_count
        FROM {export} WHERE seller IS NOT NULL GROUP BY ALL)"""


def build_stages_sql(versions: str) -> str:
    """Build a subquery with one row per business key and 0/1 flags for funnel stages reached."""
    return f"""(
        SELECT external_id, 1 AS created,
               bool_or(status IN ('paid', 'delivered'))::INT AS paid,
               bool_or(status IN ('prod_started', 'delivered'))::INT AS prod_started,
               bool_or(status IN ('shipped', 'delivered'))::INT AS shipped,
               bool_or(status = 'delivered')::INT AS delivered
        FROM {versions} GROUP BY external_id)"""


STAGE_SUMS = """
    count(*) AS created, count(*) FILTER (paid = 1) AS paid,
    count(*) FILTER (prod_started = 1) AS prod_started, count(*) FILTER (shipped = 1) AS shipped,
    count(*) FILTER (delivered = 1) AS delivered"""


def build_conversions_sql(versions: str) -> str:
    """Build a subquery of the five funnel conversion rates, with `place` as the sort key."""
    return f"""(
        SELECT *, coalesce(round_even(numerator / nullif(denominator, 0) * 10000, 0), 0) / 10000
                  AS ratio
        FROM (SELECT unnest(range(5)) AS place,
                     unnest(['paid/created', 'prod_started/paid', 'shipped/prod_started',
                             'delivered/shipped', 'delivered/created']) AS stage,
                     unnest([paid, prod_started, shipped, delivered, delivered]) AS numerator,
                     unnest([created, paid, prod_started, shipped, created]) AS denominator
              FROM (SELECT {STAGE_SUMS} FROM {build_stages_sql(versions)})))"""


EXPORT = build_export_sql(PERIOD_WINNERS)
FULL_EXPORT = build_export_sql(WINNERS)

ORDER_COLUMNS = (
    "id, external_id, date, channel, seller_id, status, updated_at, delivered_at"
)
ORDER_MESSAGES = """(
    SELECT DISTINCT * FROM order_feed
    WHERE COLUMNS(* EXCLUDE (seller_id, delivered_at)) IS NOT NULL)"""
ITEM_MESSAGES = "(SELECT DISTINCT * FROM item_feed WHERE COLUMNS(*) IS NOT NULL)"
FEED_VERSIONS = f"""(
    SELECT * FROM {ORDER_MESSAGES}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, msg_id DESC) = 1)"""
MERGED_VERSIONS = f"""(
    SELECT {ORDER_COLUMNS} FROM {FEED_VERSIONS}
    UNION ALL
    SELECT {ORDER_COLUMNS} FROM order_versions WHERE id NOT IN (SELECT id FROM {FEED_VERSIONS}))"""


def build_nightly_snapshots_sql(query: str, num_nights: int) -> str:
    """Build a union of midnight snapshots of `query`, shifting the period and merging the feeds."""

    def build_snapshot_sql(night: int) -> str:
        as_of = f"TIMESTAMP '2025-07-01' + INTERVAL {night} DAY"
        feed_filter = f"sent_at < {as_of} OR {night == num_nights}"
        shifted_query = query.replace(IN_PERIOD, f"date >= {as_of} - INTERVAL 90 DAY")
        return f"""(
            WITH order_feed AS (FROM main.order_feed WHERE {feed_filter}),
            item_feed AS (FROM main.item_feed WHERE {feed_filter}),
            merged AS MATERIALIZED {MERGED_VERSIONS},
            order_versions AS (FROM merged),
            order_items AS (FROM main.order_items UNION ALL BY NAME FROM {ITEM_MESSAGES})
            SELECT {as_of} AS as_of, * FROM ({shifted_query}))"""

    return " UNION ALL ".join(
        build_snapshot_sql(night) for night in range(1, num_nights + 1)
    )
