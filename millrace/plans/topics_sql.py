"""DuckDB SQL equivalents of the raw topic jobs.

DuckDB's JSON parser is slightly more lenient than the standard and repairs invalid UTF-8 differently, so
wire format edge cases are tested against Python's parser instead.
"""

from millrace.plans.orders_sql import PRODUCTS_AS_STRING

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"

# Deduplicated records, with the key decoded as both text and a number, and the value as JSON if valid.
RECORDS = """
SELECT DISTINCT *, decode(record_key, 'replace') AS key_text,
       CASE WHEN octet_length(record_key) = 8 THEN CAST(CAST(record_key AS BIT) AS BIGINT) END AS seq,
       CASE WHEN json_valid(decode(record_value, 'replace')) THEN decode(record_value, 'replace') END AS doc
FROM topic_records
"""

DECODE_MESSAGES = f"""
WITH wrapped AS (
  SELECT *, json_keys(doc)[1] AS kind, (doc -> '$.*')[1] AS body
  FROM ({RECORDS}) WHERE topic = 'feed-messages' AND len(json_keys(doc)) = 1),
ids AS (
  SELECT *, CAST(body -> IF(kind = 'Connect', '$.user', '$.from') AS VARCHAR) AS src_text,
         CASE WHEN kind IN ('Follow', 'Unfollow') THEN CAST(body -> '$.to' AS VARCHAR) END AS dst_text
  FROM wrapped)
SELECT pos, partition_no, seq, kind,
       TRY_CAST(regexp_extract(src_text, '^-?[0-9]+$') AS BIGINT) AS src,
       TRY_CAST(regexp_extract(dst_text, '^-?[0-9]+$') AS BIGINT) AS dst, ts
FROM ids WHERE src IS NOT NULL AND (dst IS NOT NULL OR kind IN ('Connect', 'Update'))
"""

WELL_FORMED_ORDERS = f"""
SELECT pos, topic, doc ->> '$.orderId' AS order_id, key_text AS user_id, doc ->> '$.user' AS stated_user,
       doc ->> '$.products[*]' AS products, TRY_CAST(doc ->> '$.amount' AS DOUBLE) AS amount, ts
FROM ({RECORDS})
WHERE topic = 'orders-by-user' AND json_type(doc, '$.orderId') = 'VARCHAR' AND json_type(doc, '$.user') = 'VARCHAR'
  AND json_type(doc, '$.amount') IN {_NUMBER_TYPES} AND json_type(doc, '$.products') = 'ARRAY'
  AND list_has_all(['VARCHAR'], json_type(doc, '$.products[*]'))
"""

WELL_FORMED_DISCOUNTS = f"""
SELECT pos, topic, key_text AS profile, doc ->> '$.profile' AS stated, TRY_CAST(doc ->> '$.amount' AS DOUBLE) AS factor
FROM ({RECORDS})
WHERE topic = 'discounts' AND json_type(doc, '$.profile') = 'VARCHAR' AND json_type(doc, '$.amount') IN {_NUMBER_TYPES}
"""

WELL_FORMED_PAYMENTS = f"""
SELECT pos, topic, key_text AS order_id, doc ->> '$.orderId' AS stated, doc ->> '$.status' AS status, ts
FROM ({RECORDS})
WHERE topic = 'payments' AND json_type(doc, '$.orderId') = 'VARCHAR' AND json_type(doc, '$.status') = 'VARCHAR'
"""

DECODE_ORDERS = f"SELECT pos, order_id, user_id, stated_user, {PRODUCTS_AS_STRING}, amount, ts FROM ({WELL_FORMED_ORDERS})"

REJECTED_RECORDS = f"""
WITH well_formed AS (
  SELECT pos FROM ({DECODE_MESSAGES}) UNION ALL SELECT pos FROM ({WELL_FORMED_ORDERS}) UNION ALL
  SELECT pos FROM ({WELL_FORMED_DISCOUNTS}) UNION ALL SELECT pos FROM ({WELL_FORMED_PAYMENTS})),
judged AS (
  SELECT *, CASE WHEN record_value IS NOT NULL AND doc IS NULL THEN 'not_json'
                 WHEN record_value IS NOT NULL AND pos NOT IN (FROM well_formed) THEN 'wrong_shape'
                 WHEN topic = 'feed-messages' AND seq IS NULL THEN 'bad_key' END AS reason
  FROM ({RECORDS}) WHERE topic IN ('feed-messages', 'orders-by-user', 'discounts', 'payments'))
SELECT pos, topic, reason, hex(record_key) AS key_hex, hex(record_value) AS value_hex
FROM judged WHERE reason IS NOT NULL
"""

KEY_MISMATCHES = f"""
SELECT * FROM (
  SELECT pos, topic, user_id AS record_key, stated_user AS stated_key FROM ({WELL_FORMED_ORDERS}) UNION ALL
  SELECT pos, topic, profile, stated FROM ({WELL_FORMED_DISCOUNTS}) UNION ALL
  SELECT pos, topic, order_id, stated FROM ({WELL_FORMED_PAYMENTS}))
WHERE record_key IS DISTINCT FROM stated_key
"""

ENCODE_MESSAGES = """
SELECT pos, lpad(hex(seq), 16, '0') AS key_hex,
       CAST(json_object(kind, CASE kind WHEN 'Connect' THEN json_object('user', src)
                                        WHEN 'Update' THEN json_object('from', src)
                                        ELSE json_object('from', src, 'to', dst) END) AS VARCHAR) AS value_json, ts
FROM feed_messages
WHERE src IS NOT NULL AND (kind IN ('Connect', 'Update') OR (kind IN ('Follow', 'Unfollow') AND dst IS NOT NULL))
"""

COMPACT_TABLE_TOPICS = """
SELECT topic, hex(record_key) AS key_hex, hex(record_value) AS value_hex, pos, ts,
       count(*) OVER same_key - 1 AS n_replaced
FROM (SELECT DISTINCT * FROM topic_records)
WHERE topic IN ('discount-profiles-by-user', 'discounts') AND record_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, record_key)
QUALIFY pos = max(pos) OVER same_key AND record_value IS NOT NULL
"""

LOG_LATENESS = """
WITH lags AS (
  SELECT *, (epoch_us(max(ts) OVER (PARTITION BY topic, partition_no ORDER BY pos)) - epoch_us(ts)) / 1e6 AS lag
  FROM (SELECT DISTINCT * FROM topic_records))
SELECT topic, partition_no, count(*) AS n_records, count(*) FILTER (lag > 0) AS n_behind,
       count(*) FILTER (lag > 300) AS n_over_5_minutes, count(*) FILTER (lag > 86400) AS n_over_day,
       max(lag) AS max_lag_seconds
FROM lags GROUP BY ALL
"""
