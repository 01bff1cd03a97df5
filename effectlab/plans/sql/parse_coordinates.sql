-- include: _base
SELECT event_id,
  CASE WHEN regexp_full_match(latitude, '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(latitude AS DOUBLE) END AS latitude_deg,
  CASE WHEN regexp_full_match(longitude, '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(longitude AS DOUBLE) END AS longitude_deg
FROM current_events
