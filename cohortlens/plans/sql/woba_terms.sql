-- Per weighted batting row: the numerator as the nearest double, the exact denominator.
WITH {profile}
SELECT player_id, year_id, stint, CAST(num_m AS DOUBLE) / 1000.0 AS num, CAST(den AS BIGINT) AS den FROM terms
