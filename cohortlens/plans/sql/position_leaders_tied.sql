-- Every position sharing the top career total.
WITH s AS (
  SELECT player_id,
    CAST(COALESCE(SUM(g_c), 0) AS BIGINT) AS c, CAST(COALESCE(SUM(g_p), 0) AS BIGINT) AS p,
    CAST(COALESCE(SUM(g_1b), 0) AS BIGINT) AS b1, CAST(COALESCE(SUM(g_2b), 0) AS BIGINT) AS b2,
    CAST(COALESCE(SUM(g_3b), 0) AS BIGINT) AS b3, CAST(COALESCE(SUM(g_ss), 0) AS BIGINT) AS ss,
    CAST(COALESCE(SUM(g_dh), 0) AS BIGINT) AS dh, CAST(COALESCE(SUM(g_of), 0) AS BIGINT) AS outf
  FROM appearances GROUP BY player_id
),
l AS (
  SELECT player_id, list_filter(
    [CASE WHEN c = m THEN 'C' END, CASE WHEN p = m THEN 'P' END, CASE WHEN b1 = m THEN '1B' END,
     CASE WHEN b2 = m THEN '2B' END, CASE WHEN b3 = m THEN '3B' END, CASE WHEN ss = m THEN 'SS' END,
     CASE WHEN dh = m THEN 'DH' END, CASE WHEN outf = m THEN 'OF' END], lambda x: x IS NOT NULL) AS leaders
  FROM (SELECT *, greatest(c, p, b1, b2, b3, ss, dh, outf) AS m FROM s)
)
SELECT player_id, leaders, leaders[1] AS most_played, CAST(len(leaders) AS INTEGER) AS tied FROM l
