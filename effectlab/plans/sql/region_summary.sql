-- include: _base
SELECT k.continent, k.region, count(*) AS n_events, count(DISTINCT c.gwno) AS n_countries,
       coalesce(sum(c.fatalities), 0) AS total_fatalities,
       round(avg(c.fatalities), 6) + 0.0 AS mean_fatalities
FROM current_events c LEFT JOIN countries k ON k.gwno = c.gwno
GROUP BY k.continent, k.region
