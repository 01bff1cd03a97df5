-- include: _base
, history AS (
  SELECT nullif(nullif(trim(country, w), ''), 'NA') AS country, nullif(nullif(trim(location, w), ''), 'NA') AS location,
    fatalities, nullif(nullif(trim(event_date, w), ''), 'NA') AS d
  FROM current_events, ws),
dated AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')
    WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(d, '%d/%m/%Y') END AS DATE) AS day
  FROM history),
asked AS (
  SELECT event_id, country, location, CAST(CASE
    WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(event_date, '%Y-%m-%d')
    WHEN regexp_full_match(event_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(event_date, '%d/%m/%Y') END AS DATE) AS day
  FROM model_table)
SELECT a.event_id, a.day AS event_day,
  CASE WHEN a.day IS NOT NULL THEN count(h.day) END AS country_events,
  CASE WHEN a.day IS NOT NULL THEN CAST(coalesce(sum(h.fatalities), 0) AS BIGINT) END AS country_fatalities,
  CASE WHEN a.day IS NOT NULL THEN count(h.day) FILTER (h.location = a.location) END AS location_events,
  CASE WHEN a.day IS NOT NULL THEN CAST(coalesce(sum(h.fatalities) FILTER (h.location = a.location), 0) AS BIGINT) END AS location_fatalities
FROM asked a LEFT JOIN dated h ON h.country = a.country AND a.day - h.day BETWEEN 1 AND 365
GROUP BY a.event_id, a.day, a.country, a.location
