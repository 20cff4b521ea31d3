-- The report for designated hitters with default cutoff, floor and percentile.
WITH {profile},
dh AS (SELECT * FROM profile WHERE pos = 'DH' AND woba IS NOT NULL),
m AS (SELECT * FROM dh WHERE ind AND last_year < 2017),
mn AS (SELECT COUNT(*) AS n FROM m),
mr AS (SELECT woba, ROW_NUMBER() OVER (ORDER BY woba, player_id) AS rnk FROM m),
t AS (SELECT mr.woba AS threshold, mn.n FROM mr, mn WHERE mr.rnk = CAST(ceil(0.25 * mn.n) AS BIGINT)),
e AS (
  SELECT d.player_id, d.pos, d.woba, t.n FROM dh d, t
  WHERE NOT d.ind AND d.last_year < 2017 AND d.total_ab > 4000 AND d.woba > t.threshold
)
SELECT player_id, pos AS most_played_position, woba,
  (CAST((SELECT COUNT(*) FROM m WHERE m.woba < e.woba) AS DOUBLE) / CAST(n AS DOUBLE)) * 100.0 AS percentage
FROM e
