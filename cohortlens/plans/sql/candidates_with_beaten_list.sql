-- Each candidate with the sorted ids of the members they outperform.
WITH {profile},
l AS (
  SELECT e.player_id, list_sort(list(m.player_id) FILTER (WHERE m.player_id IS NOT NULL)) AS ids
  FROM eligible e LEFT JOIN cohort m ON e.pos = m.pos AND m.woba < e.woba
  GROUP BY e.player_id
)
SELECT e.player_id, e.pos AS most_played_position, e.woba, CAST(len(l.ids) AS INTEGER) AS beaten, l.ids AS beaten_ids
FROM eligible e JOIN l ON e.player_id = l.player_id
