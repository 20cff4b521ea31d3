-- The hits-only report from text lines, as fixed-decimal lines.
WITH {routing},
wm AS (
  SELECT season AS year_id, CAST(w_1b * 1000 AS BIGINT) AS m_1b, CAST(w_2b * 1000 AS BIGINT) AS m_2b,
    CAST(w_3b * 1000 AS BIGINT) AS m_3b, CAST(w_hr * 1000 AS BIGINT) AS m_hr
  FROM woba_weights
),
seasons AS (
  SELECT b.player_id, b.year_id, MAX(CASE WHEN w.m_1b IS NOT NULL THEN 1 ELSE 0 END) AS weighted,
    SUM(w.m_1b * (COALESCE(b.h, 0) - COALESCE(b.doubles, 0) - COALESCE(b.triples, 0) - COALESCE(b.hr, 0))
      + w.m_2b * COALESCE(b.doubles, 0) + w.m_3b * COALESCE(b.triples, 0) + w.m_hr * COALESCE(b.hr, 0)) AS num_m,
    SUM(COALESCE(b.ab, 0)) AS ab
  FROM bat b LEFT JOIN wm w ON b.year_id = w.year_id
  GROUP BY b.player_id, b.year_id
),
car AS (
  SELECT player_id,
    CAST(COALESCE(SUM(CASE WHEN weighted = 1 AND ab > 0 THEN num_m ELSE 0 END), 0) AS BIGINT) AS num_m,
    CAST(COALESCE(SUM(CASE WHEN weighted = 1 AND ab > 0 THEN ab ELSE 0 END), 0) AS BIGINT) AS den,
    CAST(COALESCE(SUM(ab), 0) AS BIGINT) AS total_ab, MAX(year_id) AS last_year
  FROM seasons GROUP BY player_id
),
tot AS (
  SELECT player_id, SUM(COALESCE(g_c, 0)) AS c, SUM(COALESCE(g_p, 0)) AS p, SUM(COALESCE(g_1b, 0)) AS b1,
    SUM(COALESCE(g_2b, 0)) AS b2, SUM(COALESCE(g_3b, 0)) AS b3, SUM(COALESCE(g_ss, 0)) AS ss,
    SUM(COALESCE(g_lf, 0) + COALESCE(g_cf, 0) + COALESCE(g_rf, 0)) AS outf, SUM(COALESCE(g_dh, 0)) AS dh
  FROM app GROUP BY player_id
),
pos AS (
  SELECT player_id, CASE greatest(c, p, b1, b2, b3, ss, outf, dh)
    WHEN c THEN 'C' WHEN p THEN 'P' WHEN b1 THEN '1B' WHEN b2 THEN '2B' WHEN b3 THEN '3B'
    WHEN ss THEN 'SS' WHEN outf THEN 'OF' ELSE 'DH' END AS pos
  FROM tot
),
flags AS (SELECT player_id, bool_or(inducted = 'Y') AS ind FROM halloffame GROUP BY player_id),
profile AS (
  SELECT c.player_id, p.pos, c.last_year, c.total_ab, COALESCE(f.ind, false) AS ind,
    CASE WHEN c.den = 0 THEN 0.0 ELSE CAST(c.num_m AS DOUBLE) / CAST(c.den * 1000 AS DOUBLE) END AS woba
  FROM car c JOIN pos p ON c.player_id = p.player_id LEFT JOIN flags f ON c.player_id = f.player_id
),
cohort AS (SELECT * FROM profile WHERE ind AND last_year < 2017 AND pos IN ('C', 'OF', '1B', '2B', '3B', 'SS')),
cohort_n AS (SELECT pos, COUNT(*) AS n FROM cohort GROUP BY pos),
cohort_rank AS (SELECT pos, woba, ROW_NUMBER() OVER (PARTITION BY pos ORDER BY woba, player_id) AS rnk FROM cohort),
thresholds AS (
  SELECT r.pos, n.n, r.woba AS threshold FROM cohort_rank r JOIN cohort_n n ON r.pos = n.pos
  WHERE r.rnk = CAST(ceil(0.25 * n.n) AS BIGINT)
),
eligible AS (
  SELECT p.player_id, p.pos, p.woba, t.n,
    (CAST((SELECT COUNT(*) FROM cohort m WHERE m.pos = p.pos AND m.woba < p.woba) AS DOUBLE) / CAST(t.n AS DOUBLE)) * 100.0 AS pct
  FROM profile p JOIN thresholds t ON p.pos = t.pos
  WHERE NOT p.ind AND p.last_year < 2017 AND p.total_ab > 4000 AND p.woba > t.threshold
)
SELECT player_id || ',' || pos || ',' || (CASE WHEN (woba) < 0 THEN '-' ELSE '' END || CAST(CAST(CAST(substr(printf('%.60f', abs(woba)), 1, strpos(printf('%.60f', abs(woba)), '.') + 6) AS DECIMAL(18,6)) + CASE WHEN substr(printf('%.60f', abs(woba)), strpos(printf('%.60f', abs(woba)), '.') + 6 + 1, 1) >= '5' THEN 0.000001 ELSE 0 END AS DECIMAL(18,6)) AS VARCHAR)) || ',' || (CASE WHEN (pct) < 0 THEN '-' ELSE '' END || CAST(CAST(CAST(substr(printf('%.60f', abs(pct)), 1, strpos(printf('%.60f', abs(pct)), '.') + 2) AS DECIMAL(18,2)) + CASE WHEN substr(printf('%.60f', abs(pct)), strpos(printf('%.60f', abs(pct)), '.') + 2 + 1, 1) >= '5' THEN 0.01 ELSE 0 END AS DECIMAL(18,2)) AS VARCHAR)) AS line FROM eligible
