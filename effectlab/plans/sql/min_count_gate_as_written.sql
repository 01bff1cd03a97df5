-- include: _base
SELECT event_type, round(avg(fatalities), 6) + 0.0 AS mean_fatalities
FROM tr GROUP BY event_type
HAVING (SELECT count(DISTINCT event_type) FROM tr) >= 100
