-- Career figures with the sorted ballot history attached.
WITH {profile},
h AS (
  SELECT player_id, list({'year_id': year_id, 'voted_by': voted_by, 'votes': votes, 'inducted': inducted, 'category': category}
    ORDER BY year_id, voted_by, inducted, votes NULLS FIRST, category) AS ballots
  FROM halloffame GROUP BY player_id
)
SELECT c.player_id,
  CASE WHEN c.den = 0 THEN 0.0 ELSE CAST(c.num_m AS DOUBLE) / CAST(c.den * 1000 AS DOUBLE) END AS woba,
  c.total_ab, c.last_year, COALESCE(h.ballots, []) AS ballots
FROM career c LEFT JOIN h ON c.player_id = h.player_id
