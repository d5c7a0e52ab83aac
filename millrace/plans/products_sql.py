"""The product reports in DuckDB SQL."""

from millrace.plans.pricing_sql import PRICED_ORDERS

TOP_PRODUCTS_BY_PROFILE = f"""
WITH sales AS (
  SELECT profile, product, count(*) AS n
  FROM (SELECT profile, unnest(products) AS product FROM ({PRICED_ORDERS}) WHERE complete)
  WHERE profile IS NOT NULL AND product IS NOT NULL GROUP BY ALL)
SELECT profile, CAST(row_number() OVER (PARTITION BY profile ORDER BY n DESC, product) AS INTEGER) AS place, product, n
FROM sales QUALIFY place <= 10
"""

PRODUCT_PAIRS = """
WITH last_versions AS (
  SELECT * FROM user_orders WHERE order_id IS NOT NULL QUALIFY pos = max(pos) OVER (PARTITION BY order_id)),
items AS (
  SELECT DISTINCT * FROM (SELECT order_id, unnest(products) AS product FROM last_versions) WHERE product IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS n FROM items)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_baskets,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product < b.product
GROUP BY a.product, b.product, a.n, b.n HAVING count(*) >= 2
"""
