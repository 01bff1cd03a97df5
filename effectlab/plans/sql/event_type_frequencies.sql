-- include: _base
SELECT event_type, count(*) AS n FROM complete GROUP BY event_type
