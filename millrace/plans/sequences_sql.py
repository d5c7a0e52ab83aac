"""The sequence jobs in DuckDB SQL."""

_DEDUPLICATED_MESSAGES = """
SELECT *, dense_rank() OVER so_far = seq AS released, max(pos) OVER so_far AS release_pos
FROM (SELECT * FROM feed_messages WHERE seq >= 1 QUALIFY pos = min(pos) OVER (PARTITION BY stream_id, seq))
WINDOW so_far AS (PARTITION BY stream_id ORDER BY seq)
"""

RESEQUENCE = f"SELECT stream_id, seq, pos, release_pos, kind, src, dst, ts FROM ({_DEDUPLICATED_MESSAGES}) WHERE released"

SEQUENCE_CHECK = f"""
WITH progress AS (SELECT stream_id, release_pos, max(seq) AS reached FROM ({RESEQUENCE}) GROUP BY ALL)
SELECT m.pos, m.stream_id, m.seq, coalesce(reached, 0) + 1 AS expected,
       CASE WHEN seq IS NULL THEN 'unnumbered' WHEN seq = expected THEN 'in_order'
            WHEN seq > expected THEN 'early' ELSE 'stale' END AS verdict
FROM feed_messages m ASOF LEFT JOIN progress p ON m.stream_id = p.stream_id AND m.pos > p.release_pos
"""

PENDING_MESSAGES = f"""
SELECT stream_id, seq, 1 + count(*) FILTER (released) OVER (PARTITION BY stream_id) AS waiting_for,
       pos, kind, src, dst, ts
FROM ({_DEDUPLICATED_MESSAGES}) QUALIFY NOT released
"""

SEQUENCE_GAPS = f"""
WITH steps AS (
  SELECT stream_id, lag(seq, 1, 0) OVER (PARTITION BY stream_id ORDER BY seq) + 1 AS gap_from, seq - 1 AS gap_to,
         row_number() OVER (PARTITION BY stream_id ORDER BY seq DESC) AS n_behind
  FROM ({_DEDUPLICATED_MESSAGES}))
SELECT *, gap_from = min(gap_from) OVER (PARTITION BY stream_id) AS blocking FROM steps WHERE gap_from <= gap_to
"""

SEQUENCE_BACKLOG = f"""
WITH winners AS ({_DEDUPLICATED_MESSAGES}),
moves AS (SELECT stream_id, pos, 1 AS step FROM winners
          UNION ALL SELECT stream_id, release_pos, -1 FROM winners WHERE released),
levels AS (SELECT stream_id, sum(step) OVER (PARTITION BY stream_id ORDER BY pos) AS held FROM moves)
SELECT m.stream_id, count(*) AS n_rows, count(*) FILTER (released) AS n_released,
       count(*) FILTER (NOT released) AS n_pending, count(*) FILTER (released IS NULL) AS n_dropped,
       (SELECT CAST(coalesce(max(held), 0) AS BIGINT) FROM levels l WHERE l.stream_id = m.stream_id) AS peak_pending
FROM feed_messages m LEFT JOIN winners w ON w.pos = m.pos GROUP BY m.stream_id
"""

REUSED_NUMBERS = f"""
SELECT stream_id, seq, m.pos, w.pos AS first_pos, m.kind, m.src, m.dst, m.ts
FROM feed_messages m JOIN ({_DEDUPLICATED_MESSAGES}) w USING (stream_id, seq)
WHERE (m.kind, m.src, m.dst) IS DISTINCT FROM (w.kind, w.src, w.dst)
"""

REORDER_IMPACT = f"""
WITH arrived AS (
  SELECT dst, src, last(kind ORDER BY pos) = 'Follow' AS follows FROM feed_messages
  WHERE kind IN ('Follow', 'Unfollow') AND src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL),
restored AS (
  SELECT dst, src, last(kind ORDER BY release_pos, seq) = 'Follow' AS follows FROM ({RESEQUENCE})
  WHERE kind IN ('Follow', 'Unfollow') GROUP BY ALL)
SELECT dst AS followee, src AS follower, a.follows AS by_arrival, coalesce(r.follows, false) AS by_sequence
FROM arrived a LEFT JOIN restored r USING (dst, src) WHERE by_arrival <> by_sequence
"""
