"""The profile and discount jobs in DuckDB SQL."""

from millrace.plans.orders_sql import PRODUCTS_AS_STRING

_PROFILE_VERSIONS = """
SELECT * FROM profile_log WHERE user_id IS NOT NULL QUALIFY pos = max(pos) OVER (PARTITION BY user_id, ts)
"""
_LATEST_DISCOUNT_RECORDS = """
SELECT * FROM discount_log WHERE profile IS NOT NULL QUALIFY pos = max(pos) OVER (PARTITION BY profile)
"""

# All orders with their as-of profile and current discount factor, null where unmatched.
PRICED_ORDERS = f"""
SELECT o.*, p.profile, d.factor,
       o.order_id IS NOT NULL AND o.user_id IS NOT NULL AND o.amount IS NOT NULL AS complete
FROM user_orders o
ASOF LEFT JOIN ({_PROFILE_VERSIONS}) p ON o.user_id = p.user_id AND o.ts >= p.ts
LEFT JOIN ({_LATEST_DISCOUNT_RECORDS}) d ON d.profile = p.profile
"""

LATEST_PROFILES = """
SELECT user_id, profile, pos, ts FROM profile_log WHERE user_id IS NOT NULL
QUALIFY pos = max(pos) OVER (PARTITION BY user_id) AND profile IS NOT NULL
"""

LATEST_DISCOUNTS = f"SELECT profile, factor, pos, ts FROM ({_LATEST_DISCOUNT_RECORDS}) WHERE factor IS NOT NULL"

USER_DISCOUNTS = f"""
SELECT u.user_id, u.profile, d.factor,
       CASE WHEN d.pos IS NULL THEN 'unlisted' WHEN d.factor IS NULL THEN 'deleted' ELSE 'live' END AS discount_state
FROM ({LATEST_PROFILES}) u LEFT JOIN ({_LATEST_DISCOUNT_RECORDS}) d ON d.profile = u.profile
"""

PROFILE_HISTORY = f"""
WITH versions AS ({_PROFILE_VERSIONS}),
ended AS (
  SELECT v.*, (SELECT min(w.ts) FROM versions w
               WHERE w.user_id = v.user_id AND w.ts > v.ts AND w.profile IS DISTINCT FROM v.profile) AS valid_to
  FROM versions v WHERE profile IS NOT NULL)
SELECT user_id, min(ts) AS valid_from, valid_to, profile FROM ended GROUP BY ALL
"""

ORDERS_WITH_PROFILE = f"""
SELECT pos, order_id, user_id, {PRODUCTS_AS_STRING}, amount, profile, ts
FROM ({PRICED_ORDERS}) WHERE complete AND profile IS NOT NULL
"""

DISCOUNTED_ORDERS = f"""
SELECT pos, order_id, user_id, {PRODUCTS_AS_STRING}, profile, amount * factor AS amount, ts
FROM ({PRICED_ORDERS}) WHERE complete AND factor IS NOT NULL
"""

DISCOUNT_DRIFT = f"""
WITH versions AS (SELECT * FROM discount_log QUALIFY pos = max(pos) OVER (PARTITION BY profile, ts))
SELECT o.pos, o.order_id, o.profile, v.factor AS factor_then, o.factor AS factor_now,
       amount * v.factor AS amount_then, amount * o.factor AS amount_now
FROM ({PRICED_ORDERS}) o ASOF LEFT JOIN versions v ON o.profile = v.profile AND o.ts >= v.ts
WHERE complete AND o.profile IS NOT NULL AND v.factor IS DISTINCT FROM o.factor
"""
