-- Every ballot of a person beside each 'Y' ballot of the same person.
SELECT a.player_id, a.year_id AS ballot_year, a.voted_by AS ballot_by, b.year_id AS inducted_year,
  b.voted_by AS inducted_by, b.category, CAST(b.year_id - a.year_id AS BIGINT) AS years_waited
FROM halloffame a JOIN halloffame b ON a.player_id = b.player_id AND b.inducted = 'Y'
