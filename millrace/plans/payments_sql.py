"""The payment jobs in DuckDB SQL."""

from millrace.plans.pricing_sql import DISCOUNTED_ORDERS, PRICED_ORDERS

# Matches order ``o`` to a PAID payment ``p`` within five minutes, inclusive.
PAYMENT_JOIN_CONDITION = "p.order_id = o.order_id AND p.status = 'PAID' AND abs(epoch_us(p.ts) - epoch_us(o.ts)) <= 300000000"

PAID_ORDERS = f"""
SELECT o.pos AS order_pos, p.pos AS payment_pos, o.order_id, user_id, products, amount, greatest(o.ts, p.ts) AS ts
FROM ({DISCOUNTED_ORDERS}) o JOIN payments p ON {PAYMENT_JOIN_CONDITION}
"""

ORDER_OUTCOMES = f"""
SELECT pos, order_id,
       CASE WHEN NOT complete THEN 'invalid'
            WHEN profile IS NULL THEN 'no_profile'
            WHEN factor IS NULL THEN 'no_discount'
            WHEN EXISTS (FROM payments p WHERE {PAYMENT_JOIN_CONDITION}) THEN 'paid'
            WHEN EXISTS (FROM payments p WHERE p.order_id = o.order_id AND status = 'PAID') THEN 'paid_outside_window'
            WHEN EXISTS (FROM payments p WHERE p.order_id = o.order_id) THEN 'not_paid'
            ELSE 'no_payment' END AS outcome
FROM ({PRICED_ORDERS}) o
"""

UNMATCHED_PAYMENTS = f"""
SELECT p.pos, p.order_id, p.ts,
       CASE WHEN p.order_id IS NULL THEN 'no_key' WHEN n.pos IS NULL THEN 'unknown_order'
            ELSE 'outside_window' END AS reason,
       (epoch_us(p.ts) - epoch_us(n.ts)) / 1e6 AS gap_seconds
FROM payments p LEFT JOIN user_orders n ON n.order_id = p.order_id
WHERE p.status = 'PAID' AND NOT EXISTS (FROM user_orders o WHERE {PAYMENT_JOIN_CONDITION})
QUALIFY row_number() OVER (PARTITION BY p.pos ORDER BY abs(gap_seconds), n.ts) = 1
"""

REPEAT_PAID_ORDERS = f"""
SELECT o.order_id, count(*) AS n_pairs, count(DISTINCT o.pos) AS n_order_rows,
       count(DISTINCT p.pos) AS n_payment_rows, count(DISTINCT p.ts) > 1 AS paid_twice
FROM user_orders o JOIN payments p ON {PAYMENT_JOIN_CONDITION}
GROUP BY ALL HAVING count(*) >= 2
"""

PAID_REVENUE_DAILY = f"""
WITH paid AS (
  SELECT * FROM ({PRICED_ORDERS}) o
  WHERE complete AND factor IS NOT NULL AND EXISTS (FROM payments p WHERE {PAYMENT_JOIN_CONDITION})
  QUALIFY pos = max(pos) OVER (PARTITION BY order_id))
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS utc_day, profile,
       count(*) AS n_orders, sum(amount) AS gross, sum(amount * factor) AS net
FROM paid GROUP BY ALL
"""

MERGE_ORDER_TIMELINE = """
SELECT origin, pos, order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY ts, origin = 'payment', pos) AS step_no, amount, status, ts
FROM (SELECT 'order' AS origin, pos, order_id, amount, ts FROM user_orders
      UNION ALL BY NAME
      SELECT 'payment' AS origin, * FROM payments)
WHERE order_id IS NOT NULL
"""
