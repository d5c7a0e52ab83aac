"""DuckDB reference queries for the follower jobs."""

# Every follow and unfollow, with its follower count delta and the position of the pair's next change.
CHANGES = """
SELECT pos, ts, dst AS followee, src AS follower, kind = 'Follow' AS follows, lead(pos) OVER pair AS next_pos,
       CAST(kind = 'Follow' AS INTEGER) - lag(CAST(kind = 'Follow' AS INTEGER), 1, 0) OVER pair AS delta
FROM feed_messages WHERE kind IN ('Follow', 'Unfollow') AND src IS NOT NULL AND dst IS NOT NULL
WINDOW pair AS (PARTITION BY dst, src ORDER BY pos)
"""

FOLLOWER_SETS = f"""
WITH changes AS ({CHANGES})
SELECT followee, follower, count(follower) OVER (PARTITION BY followee) AS n_followers
FROM (SELECT DISTINCT followee FROM changes)
LEFT JOIN (SELECT * FROM changes WHERE follows AND next_pos IS NULL) USING (followee)
"""

FOLLOWER_CHANGELOG = f"""
SELECT pos, followee, follower, delta,
       CAST(sum(delta) OVER (PARTITION BY followee ORDER BY pos) AS BIGINT) AS n_followers
FROM ({CHANGES})
"""

FOLLOW_INTERVALS = f"""
WITH changes AS ({CHANGES})
SELECT a.followee, a.follower, a.pos AS from_pos, b.pos AS to_pos, a.ts AS from_ts, b.ts AS to_ts
FROM (FROM changes WHERE delta = 1) a
ASOF LEFT JOIN (FROM changes WHERE NOT follows) b
  ON a.followee = b.followee AND a.follower = b.follower AND a.pos < b.pos
"""

FOLLOWER_GROWTH_DAILY = f"""
WITH daily AS (
  SELECT followee, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS utc_day,
         count(*) FILTER (delta = 1) AS n_gained, count(*) FILTER (delta = -1) AS n_lost
  FROM ({CHANGES}) WHERE delta <> 0 GROUP BY ALL)
SELECT *, CAST(sum(n_gained - n_lost) OVER (PARTITION BY followee ORDER BY utc_day) AS BIGINT) AS net_total
FROM daily
"""
