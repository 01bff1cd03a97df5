-- include: _base
, checks AS (
  SELECT event_id, recorded_at, unnest(list_filter([
    CASE WHEN nullif(nullif(trim(actor1, w), ''), 'NA') IS NULL THEN 'missing_actor1' END,
    CASE WHEN nullif(nullif(trim(actor2, w), ''), 'NA') IS NULL THEN 'missing_actor2' END,
    CASE WHEN nullif(nullif(trim(admin1, w), ''), 'NA') IS NULL THEN 'missing_admin1' END,
    CASE WHEN nullif(nullif(trim(admin2, w), ''), 'NA') IS NULL THEN 'missing_admin2' END,
    CASE WHEN nullif(nullif(trim(country, w), ''), 'NA') IS NULL THEN 'missing_country' END,
    CASE WHEN nullif(nullif(trim(event_date, w), ''), 'NA') IS NULL THEN 'missing_event_date' END,
    CASE WHEN nullif(nullif(trim(event_type, w), ''), 'NA') IS NULL THEN 'missing_event_type' END,
    CASE WHEN nullif(nullif(trim(location, w), ''), 'NA') IS NULL THEN 'missing_location' END,
    CASE WHEN fatalities IS NULL THEN 'missing_fatalities' END,
    CASE WHEN year IS NULL THEN 'missing_year' END,
    CASE WHEN fatalities >= 40 THEN 'fatalities_outlier' END,
    CASE WHEN latitude IS NOT NULL AND NOT regexp_full_match(latitude, '([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN 'bad_latitude' END,
    CASE WHEN longitude IS NOT NULL AND NOT regexp_full_match(longitude, '([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN 'bad_longitude' END], lambda r: r IS NOT NULL)) AS reason
  FROM conflict_events, ws)
SELECT event_id, recorded_at, reason, count(*) AS n_rows FROM checks GROUP BY ALL
