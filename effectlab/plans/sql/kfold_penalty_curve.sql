-- include: _ladders
, f AS (SELECT *, CAST(('x' || substr(md5('fold:' || CAST(event_id AS VARCHAR)), 1, 8))::BIT::BIGINT % 5 AS INTEGER) AS fold FROM tr),
fmu AS (SELECT g.fold, avg(o.fatalities) AS mu_f FROM (SELECT DISTINCT fold FROM f) g JOIN f o ON o.fold <> g.fold GROUP BY g.fold),
fs AS (SELECT g.fold, o.country, sum(o.fatalities - m.mu_f) AS s, count(*) AS n
       FROM (SELECT DISTINCT fold FROM f) g JOIN f o ON o.fold <> g.fold JOIN fmu m ON m.fold = g.fold
       GROUP BY g.fold, o.country),
cv AS (SELECT grid.penalty, sqrt(avg(power(t.fatalities - (m.mu_f + coalesce(fs.s / (fs.n + grid.penalty), 0)), 2))) AS cv_rmse
       FROM f t CROSS JOIN grid JOIN fmu m ON m.fold = t.fold
       LEFT JOIN fs ON fs.fold = t.fold AND fs.country = t.country GROUP BY grid.penalty)
SELECT penalty, round(cv_rmse, 6) + 0.0 AS cv_rmse FROM cv
