-- include: _base
, places AS (
  SELECT country, trim(location, w) AS location, coalesce(sum(fatalities), 0) AS total_fatalities,
         count(*) AS n_events
  FROM current_events, ws
  WHERE location IS NOT NULL AND trim(location, w) <> ''
  GROUP BY country, trim(location, w))
SELECT country, CAST(rank AS INTEGER) AS rank, location, total_fatalities, n_events FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_fatalities DESC, location) AS rank
  FROM places)
WHERE rank <= 5
