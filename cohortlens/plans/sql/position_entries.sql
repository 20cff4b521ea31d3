-- Career totals as ordered key/value pairs.
WITH s AS (
  SELECT player_id,
    CAST(COALESCE(SUM(g_c), 0) AS BIGINT) AS c, CAST(COALESCE(SUM(g_p), 0) AS BIGINT) AS p,
    CAST(COALESCE(SUM(g_1b), 0) AS BIGINT) AS b1, CAST(COALESCE(SUM(g_2b), 0) AS BIGINT) AS b2,
    CAST(COALESCE(SUM(g_3b), 0) AS BIGINT) AS b3, CAST(COALESCE(SUM(g_ss), 0) AS BIGINT) AS ss,
    CAST(COALESCE(SUM(g_dh), 0) AS BIGINT) AS dh, CAST(COALESCE(SUM(g_of), 0) AS BIGINT) AS outf
  FROM appearances GROUP BY player_id
)
SELECT player_id, [{'k': 'C', 'v': c}, {'k': 'P', 'v': p}, {'k': '1B', 'v': b1}, {'k': '2B', 'v': b2},
  {'k': '3B', 'v': b3}, {'k': 'SS', 'v': ss}, {'k': 'DH', 'v': dh}, {'k': 'OF', 'v': outf}] AS entries
FROM s
