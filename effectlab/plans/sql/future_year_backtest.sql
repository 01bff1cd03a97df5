-- include: _base
, folds AS (SELECT DISTINCT year AS fold FROM model_table WHERE year > (SELECT min(year) FROM model_table)),
past AS (SELECT fold, m.* FROM model_table m JOIN folds ON m.year < fold),
future AS (SELECT fold, m.* FROM model_table m JOIN folds ON m.year = fold),
f0 AS (SELECT fold, avg(fatalities) AS e, count(*) AS n FROM past GROUP BY fold),
f1 AS (SELECT t.fold, t.country AS level, avg(t.fatalities - f0.e) AS e FROM past t JOIN f0 USING (fold) GROUP BY ALL),
r1 AS (SELECT t.*, t.fatalities - f0.e - f1.e AS r FROM past t JOIN f0 USING (fold) JOIN f1 ON f1.fold = t.fold AND f1.level = t.country),
f2 AS (SELECT fold, event_type AS level, avg(r) AS e FROM r1 GROUP BY ALL),
r2 AS (SELECT t.* REPLACE (t.r - f2.e AS r) FROM r1 t JOIN f2 ON f2.fold = t.fold AND f2.level = t.event_type),
f3 AS (SELECT fold, location AS level, avg(r) AS e FROM r2 GROUP BY ALL),
r3 AS (SELECT t.* REPLACE (t.r - f3.e AS r) FROM r2 t JOIN f3 ON f3.fold = t.fold AND f3.level = t.location),
f4 AS (SELECT fold, actor1 AS level, avg(r) AS e FROM r3 GROUP BY ALL),
r4 AS (SELECT t.* REPLACE (t.r - f4.e AS r) FROM r3 t JOIN f4 ON f4.fold = t.fold AND f4.level = t.actor1),
f5 AS (SELECT fold, actor2 AS level, avg(r) AS e FROM r4 GROUP BY ALL),
predicted AS (
  SELECT t.fold, f0.n, t.fatalities, f0.e AS p0, coalesce(f1.e, 0) AS p1, coalesce(f2.e, 0) AS p2, coalesce(f3.e, 0) AS p3,
    coalesce(f4.e, 0) AS p4, coalesce(f5.e, 0) AS p5
  FROM future t JOIN f0 USING (fold)
  LEFT JOIN f1 ON f1.fold = t.fold AND f1.level = t.country LEFT JOIN f2 ON f2.fold = t.fold AND f2.level = t.event_type
  LEFT JOIN f3 ON f3.fold = t.fold AND f3.level = t.location LEFT JOIN f4 ON f4.fold = t.fold AND f4.level = t.actor1
  LEFT JOIN f5 ON f5.fold = t.fold AND f5.level = t.actor2),
steps AS (
  SELECT fold, n, fatalities, unnest(range(1, 7)) AS step,
    unnest([p0, p0 + p1, p0 + p1 + p2, p0 + p1 + p2 + p3, p0 + p1 + p2 + p3 + p4, p0 + p1 + p2 + p3 + p4 + p5]) AS pred
  FROM predicted)
SELECT fold AS year, CAST(step AS INTEGER) AS step, any_value(n) AS n_train, count(*) AS n_test,
  round(sqrt(avg(power(fatalities - pred, 2))), 6) + 0.0 AS rmse
FROM steps GROUP BY fold, step
