-- include: _base
SELECT fatalities, count(*) AS n FROM tr GROUP BY fatalities
