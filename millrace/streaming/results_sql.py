"""DuckDB SQL for the expected results of the streaming jobs after processing an entire log."""

from millrace.plans.deliveries_sql import FEED_DELIVERIES
from millrace.plans.followers_sql import FOLLOW_INTERVALS, FOLLOWER_SETS
from millrace.plans.orders_sql import PRODUCTS_AS_STRING, WINDOW_START
from millrace.plans.payments_sql import PAID_ORDERS, PAYMENT_JOIN_CONDITION
from millrace.plans.sequences_sql import RESEQUENCE, SEQUENCE_CHECK
from millrace.plans.topics_sql import (
    DECODE_MESSAGES,
    RECORDS,
    WELL_FORMED_DISCOUNTS,
    WELL_FORMED_ORDERS,
    WELL_FORMED_PAYMENTS,
)
from millrace.plans.words_sql import WORD_LIST

# For jobs that read raw topics, a CTE shadows the typed log table that the batch SQL reads.

# Casting a blob to text hex-escapes its non-ASCII and special bytes. All of them are word separators,
# except the two characters that lowercase to ASCII: U+0130 and the Kelvin sign.
PUBLISHED_WORD_COUNTS = rf"""
WITH lines AS (
  SELECT DISTINCT pos,
         regexp_replace(replace(replace(CAST(record_value AS VARCHAR), '\xC4\xB0', 'i '), '\xE2\x84\xAA', 'k'),
                        '\\x..', ' ', 'g') AS text
  FROM topic_records WHERE topic = 'streams-plaintext-input')
SELECT word, count(*) AS n, lpad(hex(count(*)), 16, '0') AS value_hex
FROM (SELECT unnest({WORD_LIST}) AS word FROM lines) GROUP BY word
"""

PUBLISHED_PAID_ORDERS = f"""
WITH user_orders AS ({WELL_FORMED_ORDERS}),
payments AS ({WELL_FORMED_PAYMENTS}),
profile_log AS (
  SELECT pos, key_text AS user_id, decode(record_value, 'replace') AS profile, ts
  FROM ({RECORDS}) WHERE topic = 'discount-profiles-by-user'),
discount_log AS (
  SELECT pos, profile, factor FROM ({WELL_FORMED_DISCOUNTS}) UNION ALL
  SELECT pos, key_text, NULL FROM ({RECORDS}) WHERE topic = 'discounts' AND record_value IS NULL)
SELECT * FROM ({PAID_ORDERS})
"""

ORDER_VIEW_TOTALS = f"""
WITH users AS (
  SELECT user_id, count(*) AS n_orders, count(*) FILTER (amount >= 1000) AS n_expensive,
         CAST(sum(len(products)) AS BIGINT) AS n_products,
         count(DISTINCT {WINDOW_START}) FILTER (len(products) > 0) AS n_windows
  FROM ({WELL_FORMED_ORDERS}) WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT *, CAST(sum(n_products) OVER (PARTITION BY lower(left(user_id, 1))) AS BIGINT) AS n_initial FROM users
"""

_RELEASED_RECORDS = f"""
WITH feed_messages AS (
  SELECT pos, r.partition_no AS stream_id, r.seq, kind, src, dst, r.ts
  FROM ({RECORDS}) r LEFT JOIN ({DECODE_MESSAGES}) USING (pos) WHERE topic = 'feed-messages')
SELECT stream_id AS partition_no, * FROM ({RESEQUENCE})
"""

ORDERED_RECORDS = f"""
SELECT r.partition_no, r.seq, pos, hex(record_value) AS value_hex, r.ts
FROM ({_RELEASED_RECORDS}) r JOIN ({RECORDS}) USING (pos)
"""

PUBLISHED_FOLLOWER_SETS = f"""
WITH feed_messages AS ({DECODE_MESSAGES})
SELECT followee, '[' || coalesce(string_agg(follower, ',' ORDER BY follower), '') || ']' AS followers, n_followers
FROM ({FOLLOWER_SETS}) GROUP BY ALL
"""

PUBLISHED_DELIVERIES = (
    f"WITH feed_messages AS ({DECODE_MESSAGES}) SELECT * FROM ({FEED_DELIVERIES})"
)

ORDERED_DELIVERIES = f"""
WITH feed_messages AS (
  SELECT * REPLACE (row_number() OVER (ORDER BY release_pos, seq) AS pos) FROM ({_RELEASED_RECORDS}))
SELECT partition_no, seq, recipient, release_pos, d.kind, d.src, d.dst
FROM ({FEED_DELIVERIES}) d JOIN feed_messages USING (pos)
"""

WARM_START_DELIVERIES = f"""
SELECT pos, recipient, kind, src FROM ({FEED_DELIVERIES})
WHERE 2 * CAST(pos AS HUGEINT) > (SELECT CAST(min(pos) AS HUGEINT) + max(pos) FROM feed_messages)
"""

ARCHIVE_TOTALS = """
SELECT topic, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS utc_day, count(*) AS n_records,
       count(*) - count(record_value) AS n_null_values,
       CAST(coalesce(sum(octet_length(record_value)), 0) AS BIGINT) AS value_bytes,
       min(pos) AS first_pos, max(pos) AS last_pos
FROM (SELECT DISTINCT * FROM topic_records) GROUP BY ALL
"""

CLEAN_ORDERS = f"""
SELECT pos, order_id, user_id, {PRODUCTS_AS_STRING}, amount, ts
FROM (SELECT min(pos) AS pos, order_id, user_id, products, amount, ts FROM user_orders GROUP BY ALL)
"""

FOLLOW_EDGES = f"""
SELECT followee, follower, from_pos AS since_pos, from_ts AS since_ts FROM ({FOLLOW_INTERVALS}) WHERE to_pos IS NULL
"""

ORDERS_WITH_KNOWN_PROFILE = """
SELECT o.pos, o.order_id, o.user_id, o.amount, p.profile, o.ts
FROM user_orders o ASOF JOIN profile_log p ON o.user_id = p.user_id AND o.pos >= p.pos
WHERE o.order_id IS NOT NULL AND o.amount IS NOT NULL AND p.profile IS NOT NULL
"""

ORDERS_WITH_KNOWN_DISCOUNT = f"""
SELECT o.pos, o.order_id, o.user_id, o.profile, d.factor, o.amount * d.factor AS amount
FROM ({ORDERS_WITH_KNOWN_PROFILE}) o ASOF JOIN discount_log d ON o.profile = d.profile AND o.pos >= d.pos
WHERE d.factor IS NOT NULL
"""

BRANCH_TOTALS = f"""
WITH progress AS (SELECT stream_id, max(seq) AS reached FROM ({RESEQUENCE}) GROUP BY ALL)
SELECT stream_id, count(*) FILTER (verdict = 'in_order') AS n_in_order,
       count(*) FILTER (verdict <> 'in_order') AS n_out_of_order, coalesce(max(reached), 0) + 1 AS expected_next
FROM ({SEQUENCE_CHECK}) LEFT JOIN progress USING (stream_id) GROUP BY stream_id
"""

UNPAID_ORDERS = f"""
SELECT pos, order_id, user_id, amount, ts + INTERVAL 300 SECONDS AS deadline
FROM user_orders o
WHERE order_id IS NOT NULL AND ts + INTERVAL 300 SECONDS < (SELECT max(ts) FROM payments)
  AND NOT EXISTS (FROM payments p WHERE {PAYMENT_JOIN_CONDITION})
"""

ORDER_SESSIONS = """
WITH marked AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, pos) + INTERVAL 300 SECONDS, true) AS opens
  FROM user_orders WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts, pos) AS session FROM marked)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
       CAST(coalesce(sum(list_count(products)), 0) AS BIGINT) AS n_products
FROM numbered GROUP BY user_id, session
"""

BUYER_TOTALS = f"""
WITH payments AS ({WELL_FORMED_PAYMENTS}),
newest AS (
  SELECT * FROM ({WELL_FORMED_ORDERS}) WHERE user_id IS NOT NULL QUALIFY pos = max(pos) OVER (PARTITION BY order_id)),
judged AS (
  SELECT user_id, amount, EXISTS (FROM payments p WHERE {PAYMENT_JOIN_CONDITION}) AS paid,
         EXISTS (FROM payments p WHERE p.order_id = o.order_id AND status = 'REFUNDED') AS refunded
  FROM newest o)
SELECT user_id, count(*) FILTER (NOT paid) AS n_open, count(*) FILTER (paid AND NOT refunded) AS n_paid,
       count(*) FILTER (paid AND refunded) AS n_refunded,
       coalesce(sum(amount) FILTER (paid AND NOT refunded), 0) AS paid_amount
FROM judged GROUP BY user_id
"""

# DuckDB has no CRC-32 function, so compute it bitwise over the key, least significant bit of each byte first.
REKEYED_ORDERS = f"""
WITH keyed AS (
  SELECT pos, order_id, hex(encode(order_id)) AS digits, hex(record_value) AS value_hex, o.ts,
         [CAST('0x' || substr(digits, 2 * (i // 8) + 1, 2) AS BIGINT) >> (i % 8)
          FOR i IN range(4 * len(digits))] AS bits
  FROM ({WELL_FORMED_ORDERS}) o JOIN ({RECORDS}) USING (pos)),
summed AS (
  SELECT *, list_reduce(list_prepend(4294967295, bits),
                        lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384)) AS register
  FROM keyed)
SELECT pos, 'orders' AS topic, CAST(xor(register, 4294967295) % 12 AS INTEGER) AS partition_no, order_id, value_hex, ts
FROM summed
"""
