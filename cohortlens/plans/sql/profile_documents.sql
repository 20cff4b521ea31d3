-- Document-form profiles: every player with weighted batting, NULL counts as 0.
WITH weights_milli AS (
  SELECT season AS year_id,
    CAST(w_bb * 1000 AS BIGINT) AS m_bb, CAST(w_hbp * 1000 AS BIGINT) AS m_hbp,
    CAST(w_1b * 1000 AS BIGINT) AS m_1b, CAST(w_2b * 1000 AS BIGINT) AS m_2b,
    CAST(w_3b * 1000 AS BIGINT) AS m_3b, CAST(w_hr * 1000 AS BIGINT) AS m_hr
  FROM woba_weights
),
terms AS (
  SELECT b.player_id, b.year_id, COALESCE(b.ab, 0) AS ab,
    m_bb * (COALESCE(b.bb, 0) - COALESCE(b.ibb, 0)) + m_hbp * COALESCE(b.hbp, 0)
      + m_1b * (COALESCE(b.h, 0) - COALESCE(b.doubles, 0) - COALESCE(b.triples, 0) - COALESCE(b.hr, 0))
      + m_2b * COALESCE(b.doubles, 0) + m_3b * COALESCE(b.triples, 0) + m_hr * COALESCE(b.hr, 0) AS num_m,
    CAST(COALESCE(b.ab, 0) AS BIGINT) + COALESCE(b.bb, 0) - COALESCE(b.ibb, 0) + COALESCE(b.hbp, 0) + COALESCE(b.sf, 0) AS den
  FROM batting b JOIN weights_milli w ON b.year_id = w.year_id
),
career AS (
  SELECT player_id, CAST(SUM(num_m) AS BIGINT) AS num_m, CAST(SUM(den) AS BIGINT) AS den,
    CAST(SUM(ab) AS BIGINT) AS total_ab, MAX(year_id) AS last_year
  FROM terms GROUP BY player_id
),
totals AS (
  SELECT player_id,
    CAST(COALESCE(SUM(g_c), 0) AS BIGINT) AS c, CAST(COALESCE(SUM(g_p), 0) AS BIGINT) AS p,
    CAST(COALESCE(SUM(g_1b), 0) AS BIGINT) AS b1, CAST(COALESCE(SUM(g_2b), 0) AS BIGINT) AS b2,
    CAST(COALESCE(SUM(g_3b), 0) AS BIGINT) AS b3, CAST(COALESCE(SUM(g_ss), 0) AS BIGINT) AS ss,
    CAST(COALESCE(SUM(g_dh), 0) AS BIGINT) AS dh, CAST(COALESCE(SUM(g_of), 0) AS BIGINT) AS outf
  FROM appearances GROUP BY player_id
),
positions AS (
  SELECT player_id, {'k': CASE greatest(c, p, b1, b2, b3, ss, dh, outf)
      WHEN c THEN 'C' WHEN p THEN 'P' WHEN b1 THEN '1B' WHEN b2 THEN '2B'
      WHEN b3 THEN '3B' WHEN ss THEN 'SS' WHEN dh THEN 'DH' ELSE 'OF' END,
    'v': greatest(c, p, b1, b2, b3, ss, dh, outf)} AS pos
  FROM totals
),
ind AS (
  SELECT player_id, arg_min(category, (year_id, CASE WHEN category = 'Player' THEN 0 ELSE 1 END, category)) AS category
  FROM halloffame WHERE inducted = 'Y' GROUP BY player_id
)
SELECT c.player_id,
  CASE WHEN c.den = 0 THEN NULL ELSE CAST(c.num_m AS DOUBLE) / CAST(c.den * 1000 AS DOUBLE) END AS career_woba,
  lpad(CAST(c.last_year AS VARCHAR), 4, '0') AS retirement_year, c.total_ab, p.pos AS most_played_position,
  CASE WHEN i.category IS NOT NULL THEN 'Y' ELSE 'N' END AS inducted, COALESCE(i.category, 'player') AS category
FROM career c LEFT JOIN positions p ON c.player_id = p.player_id LEFT JOIN ind i ON c.player_id = i.player_id
