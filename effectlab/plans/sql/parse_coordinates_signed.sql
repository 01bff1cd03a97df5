-- include: _base
, t AS (SELECT event_id, trim(latitude, w) AS la, trim(longitude, w) AS lo FROM current_events, ws),
v AS (SELECT event_id,
  CASE WHEN regexp_full_match(la, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(la AS DOUBLE) END AS la,
  CASE WHEN regexp_full_match(lo, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(lo AS DOUBLE) END AS lo FROM t)
SELECT event_id, CASE WHEN la BETWEEN -90 AND 90 THEN la END AS latitude_deg,
       CASE WHEN lo BETWEEN -180 AND 180 THEN lo END AS longitude_deg
FROM v
