-- include: _base
SELECT CAST(row_number() OVER (ORDER BY n DESC, country) AS INTEGER) AS rank, country, n
FROM (SELECT country, count(*) AS n FROM tr GROUP BY country)
