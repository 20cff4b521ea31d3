-- Player seasons on which the batting table, the documents and the text lines disagree.
WITH {routing},
docs AS ({batting_docs_typed}),
every AS (
  SELECT player_id, year_id, 1 AS d, ab, h, doubles, triples, hr FROM batting
  UNION ALL SELECT player_id, year_id, 2, ab, h, doubles, triples, hr FROM docs
  UNION ALL SELECT player_id, year_id, 3, ab, h, doubles, triples, hr FROM bat WHERE year_id IS NOT NULL
),
sums AS (
  SELECT player_id, year_id, d, SUM(COALESCE(ab, 0)) AS ab, SUM(COALESCE(h, 0)) AS h, SUM(COALESCE(doubles, 0)) AS doubles,
    SUM(COALESCE(triples, 0)) AS triples, SUM(COALESCE(hr, 0)) AS hr
  FROM every GROUP BY player_id, year_id, d
),
seasons AS (
  SELECT player_id, year_id,
    list_filter([CASE WHEN NOT bool_or(d = 1) THEN 'batting' END, CASE WHEN NOT bool_or(d = 2) THEN 'batting_docs' END,
      CASE WHEN NOT bool_or(d = 3) THEN 'raw_lines' END], lambda x: x IS NOT NULL) AS missing_from,
    list_filter([CASE WHEN COUNT(DISTINCT ab) > 1 THEN 'ab' END, CASE WHEN COUNT(DISTINCT h) > 1 THEN 'h' END,
      CASE WHEN COUNT(DISTINCT doubles) > 1 THEN 'doubles' END, CASE WHEN COUNT(DISTINCT triples) > 1 THEN 'triples' END,
      CASE WHEN COUNT(DISTINCT hr) > 1 THEN 'hr' END], lambda x: x IS NOT NULL) AS differs_in
  FROM sums GROUP BY player_id, year_id
)
SELECT * FROM seasons WHERE len(missing_from) > 0 OR len(differs_in) > 0
