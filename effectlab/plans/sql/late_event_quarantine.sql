-- include: _base
-- include: _event_days
SELECT event_id, recorded_at, CAST(day AS DATE) AS event_day, country, fatalities,
       CAST(floor((epoch_us(recorded_at) - epoch_us(day)) / 86400000000) AS INTEGER) AS days_late
FROM days
WHERE day IS NOT NULL AND epoch_us(recorded_at) - epoch_us(day) > 30 * CAST(86400000000 AS BIGINT)
