"""The non-iterative graph reports in DuckDB SQL."""

from millrace.plans.followers_sql import CHANGES

EDGES = f"SELECT follower, followee FROM ({CHANGES}) WHERE follows AND next_pos IS NULL AND follower <> followee"

TOP_FOLLOWEES = f"""
WITH edges AS ({EDGES}),
users AS (
  SELECT e.followee AS user_id, count(*) AS n_followers,
         (SELECT count(*) FROM edges f WHERE f.follower = e.followee) AS n_following, count(back.follower) AS n_mutual
  FROM edges e LEFT JOIN edges back ON back.follower = e.followee AND back.followee = e.follower
  GROUP BY e.followee)
SELECT CAST(row_number() OVER (ORDER BY n_followers DESC, user_id) AS INTEGER) AS place, *
FROM users QUALIFY place <= 100
"""

FOLLOW_SUGGESTIONS = f"""
WITH edges AS ({EDGES}),
candidates AS (
  SELECT a.follower AS user_id, b.followee AS candidate, count(*) AS n_via
  FROM edges a JOIN edges b ON b.follower = a.followee WHERE a.follower <> b.followee GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_via DESC, candidate) AS INTEGER) AS place,
       candidate, n_via
FROM candidates ANTI JOIN edges ON follower = user_id AND followee = candidate
QUALIFY place <= 5
"""

FOLLOWER_TRIANGLES = f"""
WITH edges AS ({EDGES}),
contacts(user_id, contact) AS (SELECT follower, followee FROM edges UNION SELECT followee, follower FROM edges),
users AS (SELECT user_id, count(*) AS n_contacts FROM contacts GROUP BY user_id),
closed AS (
  SELECT a.user_id, count(*) AS n
  FROM contacts a JOIN contacts b ON a.user_id = b.user_id AND a.contact < b.contact
  JOIN contacts c ON c.user_id = a.contact AND c.contact = b.contact GROUP BY a.user_id)
SELECT user_id, n_contacts, coalesce(n, 0) AS n_triangles,
       IF(n_contacts > 1, 2 * n_triangles / (n_contacts * (n_contacts - 1)), 0) AS clustering
FROM users LEFT JOIN closed USING (user_id)
"""
