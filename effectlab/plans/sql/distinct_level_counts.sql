-- include: _base
SELECT 'country' AS term, count(DISTINCT country) AS n_levels FROM tr
UNION ALL SELECT 'location', count(DISTINCT location) FROM tr
UNION ALL SELECT 'actor1', count(DISTINCT actor1) FROM tr
UNION ALL SELECT 'actor2', count(DISTINCT actor2) FROM tr
