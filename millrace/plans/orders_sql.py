"""The order views in DuckDB SQL."""

PRODUCTS_AS_STRING = "CASE WHEN products IS NOT NULL THEN coalesce(array_to_string(products, ','), '') END AS products"
WINDOW_START = "to_timestamp(floor(epoch_us(ts) / 1e7) * 10)"

_PURCHASES = """
SELECT * FROM (SELECT pos, unnest(range(len(products))) AS item_no, user_id, unnest(products) AS product, ts
               FROM user_orders)
WHERE product IS NOT NULL
"""

EXPENSIVE_ORDERS = f"""
SELECT pos, order_id, user_id, {PRODUCTS_AS_STRING}, amount, ts FROM user_orders WHERE amount >= 1000 AND NOT isnan(amount)
"""

PRODUCT_LISTS = f"""
SELECT pos, user_id, {PRODUCTS_AS_STRING}, list_count(user_orders.products) AS n_products
FROM user_orders WHERE products IS NOT NULL
"""

PURCHASED_PRODUCTS = _PURCHASES

PRODUCTS_BY_USER = f"SELECT user_id, count(*) AS n FROM ({_PURCHASES}) WHERE user_id IS NOT NULL GROUP BY ALL"

PRODUCTS_BY_INITIAL = f"""
SELECT lower(left(user_id, 1)) AS initial, count(*) AS n FROM ({_PURCHASES}) WHERE user_id IS NOT NULL GROUP BY ALL
"""

PRODUCTS_BY_USER_WINDOW = f"""
SELECT user_id, {WINDOW_START} AS window_start, {WINDOW_START} + INTERVAL 10 SECONDS AS window_end, count(*) AS n
FROM ({_PURCHASES}) WHERE user_id IS NOT NULL GROUP BY ALL
"""

LATE_WINDOW_COUNT = f"""
WITH counted AS (
  SELECT user_id, list_count(products) AS n, {WINDOW_START} AS window_start,
         max(ts) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM user_orders WHERE user_id IS NOT NULL AND list_count(products) > 0),
judged AS (SELECT *, coalesce(stream_time >= window_start + INTERVAL 24 HOURS, false) AS late FROM counted)
SELECT user_id, window_start,
       CAST(sum(IF(late, 0, n)) AS BIGINT) AS n, CAST(sum(IF(late, n, 0)) AS BIGINT) AS n_late
FROM judged GROUP BY ALL
"""
