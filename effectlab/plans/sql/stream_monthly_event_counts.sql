-- include: _base
-- include: _event_days
, firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY recorded_at, country NULLS FIRST, event_date NULLS FIRST) AS rn
    FROM days)
  WHERE rn = 1 AND day IS NOT NULL)
SELECT country, CAST(date_trunc('month', day) AS DATE) AS month_start, count(*) AS n_events
FROM firsts
WHERE epoch_us(recorded_at) <= epoch_us(date_trunc('month', day) + INTERVAL 1 MONTH + INTERVAL 30 DAY)
GROUP BY country, date_trunc('month', day)
