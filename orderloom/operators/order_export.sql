-- The lines of each order's winning version, for the period that the parameters give. Unsorted.
WITH ranked AS (
    SELECT id AS order_id, external_id, date, channel, seller_id, status,
           row_number() OVER (
               PARTITION BY external_id
               ORDER BY isnull(delivered_at), nvl(delivered_at, updated_at) DESC, id
           ) AS place
    FROM orders
    WHERE date >= CAST(:as_of AS TIMESTAMP_NTZ) - make_dt_interval(:days)
),
-- The lines of the few huge orders, if there are any, are dealt out over 256 salts.
hot AS (
    SELECT explode(CAST(:hot_orders AS ARRAY<BIGINT>)) AS order_id, 256 AS salts
),
winners AS (
    SELECT /*+ BROADCAST(hot) */ *, explode(sequence(0, nvl(salts, 1) - 1)) AS salt
    FROM ranked LEFT JOIN hot USING (order_id)
    WHERE place = 1
),
-- This part does not depend on the period, so several periods in one query share it.
items AS (
    SELECT /*+ BROADCAST(hot) */ order_id, sku, qty, revenue, cost,
           spark_partition_id() % nvl(salts, 1) AS salt
    FROM order_items LEFT JOIN hot USING (order_id)
)
SELECT order_id, date, channel, name AS seller, external_id, sku, qty, revenue, cost,
       revenue - cost AS margin, status
FROM winners LEFT JOIN items USING (order_id, salt) LEFT JOIN sellers ON sellers.id = seller_id
WHERE salts IS NULL OR sku IS NOT NULL
