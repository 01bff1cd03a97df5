-- include: _base
, lv AS (
  SELECT 'country' AS term, country AS level, is_test FROM split
  UNION ALL SELECT 'event_type', event_type, is_test FROM split
  UNION ALL SELECT 'location', location, is_test FROM split
  UNION ALL SELECT 'actor1', actor1, is_test FROM split
  UNION ALL SELECT 'actor2', actor2, is_test FROM split),
test_lv AS (SELECT term, level, count(*) AS rows FROM lv WHERE is_test GROUP BY term, level),
train_lv AS (SELECT DISTINCT term, level FROM lv WHERE NOT is_test)
SELECT t.term, count(*) AS test_levels, count(*) FILTER (WHERE r.level IS NULL) AS unseen_levels,
       coalesce(sum(t.rows) FILTER (WHERE r.level IS NULL), 0) AS unseen_rows
FROM test_lv t LEFT JOIN train_lv r ON r.term = t.term AND r.level = t.level
GROUP BY t.term
