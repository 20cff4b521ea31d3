-- One row per inductee with the earliest induction year and its category.
WITH y AS (SELECT player_id, year_id, category FROM halloffame WHERE inducted = 'Y'),
f AS (SELECT player_id, MIN(year_id) AS inducted_year FROM y GROUP BY player_id)
SELECT f.player_id, f.inducted_year, MIN(y.category) AS category
FROM f JOIN y ON f.player_id = y.player_id AND f.inducted_year = y.year_id
GROUP BY f.player_id, f.inducted_year
