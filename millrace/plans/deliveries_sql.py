"""DuckDB reference queries for the delivery jobs."""

from millrace.plans.followers_sql import CHANGES

FEED_DELIVERIES = f"""
WITH changes AS ({CHANGES})
SELECT u.pos, c.follower AS recipient, u.kind, u.src, CAST(NULL AS BIGINT) AS dst
FROM feed_messages u JOIN changes c ON c.followee = u.src
WHERE u.kind = 'Update' AND c.follows AND c.pos < u.pos AND coalesce(u.pos < c.next_pos, true)
UNION ALL
SELECT pos, followee, 'Follow', follower, followee FROM changes WHERE follows
"""

INBOX_LATEST = f"""
SELECT recipient, CAST(row_number() OVER (PARTITION BY recipient ORDER BY pos DESC) AS INTEGER) AS place,
       pos, kind, src
FROM ({FEED_DELIVERIES}) QUALIFY place <= 20
"""

ROUTE_MESSAGES = """
SELECT pos,
       CASE WHEN src IS NULL THEN 'other'
            WHEN kind IN ('Follow', 'Unfollow') AND dst IS NOT NULL THEN 'graph'
            WHEN kind = 'Update' THEN 'update' ELSE 'other' END AS branch,
       CASE branch WHEN 'graph' THEN dst WHEN 'update' THEN src END AS feed_owner, kind, src, dst
FROM feed_messages
"""

UPDATE_AUDIENCE = f"""
WITH audiences AS (SELECT pos, count(*) AS n FROM ({FEED_DELIVERIES}) GROUP BY pos),
     first_changes AS (SELECT followee, min(pos) AS first_pos FROM ({CHANGES}) GROUP BY followee)
SELECT pos, src AS sender, coalesce(n, 0) AS n_followers, coalesce(first_pos < pos, false) AS has_set
FROM feed_messages LEFT JOIN audiences USING (pos) LEFT JOIN first_changes ON followee = src
WHERE kind = 'Update' AND src IS NOT NULL
"""

UNREAD_ON_CONNECT = f"""
WITH connects AS (
  SELECT pos, src AS user_id, lag(pos) OVER (PARTITION BY src ORDER BY pos) AS previous_pos
  FROM feed_messages WHERE kind = 'Connect' AND src IS NOT NULL)
SELECT c.pos, user_id, previous_pos, count(*) FILTER (kind = 'Update') AS n_updates,
       count(*) FILTER (kind = 'Follow') AS n_follows, count(DISTINCT src) FILTER (kind = 'Update') AS n_senders
FROM connects c LEFT JOIN ({FEED_DELIVERIES}) d
  ON recipient = user_id AND d.pos < c.pos AND coalesce(d.pos > previous_pos, true)
GROUP BY ALL
"""
