-- The report at earlier cutoffs, knowing only earlier ballots, with each named player's later induction.
WITH {profile},
cutoffs AS (SELECT unnest([1950, 1960, 1970, 1980, 1990, 2000, 2010])::INTEGER AS cutoff),
induction AS (SELECT player_id, MIN(year_id) AS year FROM halloffame WHERE inducted = 'Y' GROUP BY player_id),
known AS (
  SELECT c.cutoff, p.player_id, p.pos, p.woba, p.total_ab, i.year, COALESCE(i.year < c.cutoff, false) AS inducted
  FROM profile p JOIN cutoffs c ON p.last_year < c.cutoff LEFT JOIN induction i ON i.player_id = p.player_id
  WHERE p.pos IN ('C', 'OF', '1B', '2B', '3B', 'SS')
),
members AS (
  SELECT cutoff, pos, woba, ROW_NUMBER() OVER (PARTITION BY cutoff, pos ORDER BY woba) AS rnk, COUNT(*) OVER (PARTITION BY cutoff, pos) AS n
  FROM known WHERE inducted
),
bars AS (SELECT * FROM members WHERE rnk = CAST(ceil(0.25 * n) AS BIGINT))
SELECT k.cutoff, k.player_id, k.pos AS most_played_position, k.woba,
  (CAST((SELECT COUNT(*) FROM members m WHERE m.cutoff = k.cutoff AND m.pos = k.pos AND m.woba < k.woba) AS DOUBLE) / CAST(b.n AS DOUBLE)) * 100.0 AS percentage,
  k.year AS inducted_later
FROM known k JOIN bars b ON b.cutoff = k.cutoff AND b.pos = k.pos
WHERE NOT k.inducted AND k.total_ab > 4000 AND k.woba > b.woba
