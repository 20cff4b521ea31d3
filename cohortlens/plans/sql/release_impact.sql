-- Career figures and report membership before and after the later batting release, where they differ.
WITH merged AS ({merge_batting_updates}),
old AS (
  WITH {profile}
  SELECT c.player_id, CASE WHEN c.den = 0 THEN 0.0 ELSE CAST(c.num_m AS DOUBLE) / CAST(c.den * 1000 AS DOUBLE) END AS woba,
    c.total_ab, c.last_year, c.player_id IN (SELECT player_id FROM eligible) AS reported
  FROM career c
),
new AS (
  WITH batting AS (SELECT * FROM merged), {profile}
  SELECT c.player_id, CASE WHEN c.den = 0 THEN 0.0 ELSE CAST(c.num_m AS DOUBLE) / CAST(c.den * 1000 AS DOUBLE) END AS woba,
    c.total_ab, c.last_year, c.player_id IN (SELECT player_id FROM eligible) AS reported
  FROM career c
)
SELECT COALESCE(o.player_id, n.player_id) AS player_id, o.woba AS woba_before, n.woba AS woba_after,
  o.total_ab AS total_ab_before, n.total_ab AS total_ab_after, o.last_year AS last_year_before, n.last_year AS last_year_after,
  COALESCE(o.reported, false) AS reported_before, COALESCE(n.reported, false) AS reported_after
FROM old o FULL JOIN new n ON o.player_id = n.player_id
WHERE o.woba IS DISTINCT FROM n.woba OR o.total_ab IS DISTINCT FROM n.total_ab
  OR o.last_year IS DISTINCT FROM n.last_year OR COALESCE(o.reported, false) <> COALESCE(n.reported, false)
