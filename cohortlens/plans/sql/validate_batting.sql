-- Batting rows breaking the rate arithmetic, with the broken rules in order.
WITH r AS (
  SELECT *, list_filter([
    CASE WHEN coalesce(g < 0, false) OR coalesce(ab < 0, false) OR coalesce(r < 0, false) OR coalesce(h < 0, false)
      OR coalesce(doubles < 0, false) OR coalesce(triples < 0, false) OR coalesce(hr < 0, false) OR coalesce(rbi < 0, false)
      OR coalesce(sb < 0, false) OR coalesce(cs < 0, false) OR coalesce(bb < 0, false) OR coalesce(so < 0, false)
      OR coalesce(ibb < 0, false) OR coalesce(hbp < 0, false) OR coalesce(sh < 0, false) OR coalesce(sf < 0, false)
      OR coalesce(gidp < 0, false) THEN 'negative_count' END,
    CASE WHEN coalesce(doubles + triples + hr > h, false) THEN 'extra_base_over_hits' END,
    CASE WHEN coalesce(ibb > bb, false) THEN 'ibb_over_bb' END,
    CASE WHEN coalesce(h > ab, false) THEN 'hits_over_ab' END], lambda x: x IS NOT NULL) AS reasons
  FROM batting
)
SELECT * FROM r WHERE len(reasons) > 0
