-- Shared prelude: player profiles under the default rules (used by the report queries).
weights_milli AS (
  SELECT season AS year_id,
    CAST(w_bb * 1000 AS BIGINT) AS m_bb, CAST(w_hbp * 1000 AS BIGINT) AS m_hbp,
    CAST(w_1b * 1000 AS BIGINT) AS m_1b, CAST(w_2b * 1000 AS BIGINT) AS m_2b,
    CAST(w_3b * 1000 AS BIGINT) AS m_3b, CAST(w_hr * 1000 AS BIGINT) AS m_hr
  FROM woba_weights
),
terms AS (
  SELECT b.player_id, b.year_id, b.stint, b.team_id, b.ab,
    m_bb * (b.bb - COALESCE(b.ibb, 0)) + m_hbp * COALESCE(b.hbp, 0)
      + m_1b * (b.h - b.doubles - b.triples - b.hr) + m_2b * b.doubles
      + m_3b * b.triples + m_hr * b.hr AS num_m,
    CAST(b.ab AS BIGINT) + b.bb - COALESCE(b.ibb, 0) + COALESCE(b.hbp, 0) + COALESCE(b.sf, 0) AS den
  FROM batting b JOIN weights_milli w ON b.year_id = w.year_id
),
career AS (
  SELECT player_id,
    CAST(COALESCE(SUM(num_m), 0) AS BIGINT) AS num_m,
    CAST(COALESCE(SUM(den), 0) AS BIGINT) AS den,
    CAST(COALESCE(SUM(ab), 0) AS BIGINT) AS total_ab,
    MAX(year_id) AS last_year
  FROM terms GROUP BY player_id
),
totals AS (
  SELECT player_id,
    COALESCE(SUM(g_c), 0) AS c, COALESCE(SUM(g_p), 0) AS p, COALESCE(SUM(g_1b), 0) AS b1,
    COALESCE(SUM(g_2b), 0) AS b2, COALESCE(SUM(g_3b), 0) AS b3, COALESCE(SUM(g_ss), 0) AS ss,
    COALESCE(SUM(g_dh), 0) AS dh, COALESCE(SUM(g_lf + g_cf + g_rf), 0) AS outf
  FROM appearances GROUP BY player_id
),
positions AS (
  SELECT player_id,
    CASE greatest(c, p, b1, b2, b3, ss, dh, outf)
      WHEN c THEN 'C' WHEN p THEN 'P' WHEN b1 THEN '1B' WHEN b2 THEN '2B'
      WHEN b3 THEN '3B' WHEN ss THEN 'SS' WHEN dh THEN 'DH' ELSE 'OF' END AS pos
  FROM totals
),
flags AS (
  SELECT player_id, bool_or(inducted = 'Y') AS ind FROM halloffame GROUP BY player_id
),
profile AS (
  SELECT c.player_id, p.pos, c.last_year, c.total_ab, COALESCE(f.ind, false) AS ind,
    CASE WHEN c.den = 0 THEN 0.0 ELSE CAST(c.num_m AS DOUBLE) / CAST(c.den * 1000 AS DOUBLE) END AS woba
  FROM career c JOIN positions p ON c.player_id = p.player_id
  LEFT JOIN flags f ON c.player_id = f.player_id
),
cohort AS (
  SELECT * FROM profile
  WHERE ind AND last_year < 2017 AND pos IN ('C', 'OF', '1B', '2B', '3B', 'SS')
),
cohort_n AS (SELECT pos, COUNT(*) AS n FROM cohort GROUP BY pos),
cohort_rank AS (
  SELECT pos, woba, ROW_NUMBER() OVER (PARTITION BY pos ORDER BY woba, player_id) AS rnk FROM cohort
),
thresholds AS (
  SELECT r.pos, n.n, CAST(ceil(0.25 * n.n) AS BIGINT) AS k, r.woba AS threshold
  FROM cohort_rank r JOIN cohort_n n ON r.pos = n.pos
  WHERE r.rnk = CAST(ceil(0.25 * n.n) AS BIGINT)
),
eligible AS (
  SELECT p.player_id, p.pos, p.woba, p.total_ab, p.last_year, t.threshold, t.n
  FROM profile p JOIN thresholds t ON p.pos = t.pos
  WHERE NOT p.ind AND p.last_year < 2017 AND p.total_ab > 4000 AND p.woba > t.threshold
),
beaten AS (
  SELECT e.*, (SELECT COUNT(*) FROM cohort m WHERE m.pos = e.pos AND m.woba < e.woba) AS beaten
  FROM eligible e
)
