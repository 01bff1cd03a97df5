-- include: _base
, rows AS (SELECT s.*, k.continent FROM split s LEFT JOIN countries k ON k.country = s.country),
cmu AS (SELECT continent, avg(fatalities) AS mu, count(*) AS n_train FROM rows WHERE NOT is_test GROUP BY continent),
bc AS (SELECT r.continent, r.country, avg(r.fatalities - m.mu) AS bc
       FROM rows r JOIN cmu m ON m.continent IS NOT DISTINCT FROM r.continent
       WHERE NOT r.is_test GROUP BY r.continent, r.country),
be AS (SELECT r.continent, r.event_type, avg(r.fatalities - m.mu - b.bc) AS be
       FROM rows r JOIN cmu m ON m.continent IS NOT DISTINCT FROM r.continent
       JOIN bc b ON b.continent IS NOT DISTINCT FROM r.continent AND b.country = r.country
       WHERE NOT r.is_test GROUP BY r.continent, r.event_type)
SELECT r.continent, coalesce(any_value(m.n_train), 0) AS n_train, count(*) AS n_test,
       round(sqrt(avg(power(r.fatalities - (m.mu + coalesce(b.bc, 0) + coalesce(e.be, 0)), 2))), 6) + 0.0 AS rmse
FROM rows r LEFT JOIN cmu m ON m.continent IS NOT DISTINCT FROM r.continent
LEFT JOIN bc b ON b.continent IS NOT DISTINCT FROM r.continent AND b.country = r.country
LEFT JOIN be e ON e.continent IS NOT DISTINCT FROM r.continent AND e.event_type = r.event_type
WHERE r.is_test GROUP BY r.continent
