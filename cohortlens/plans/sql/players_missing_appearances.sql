-- Players with weighted batting and no appearance rows.
SELECT player_id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COALESCE(SUM(ab), 0) AS BIGINT) AS ab
FROM batting
WHERE year_id IN (SELECT season FROM woba_weights)
  AND player_id NOT IN (SELECT player_id FROM appearances WHERE player_id IS NOT NULL)
GROUP BY player_id
