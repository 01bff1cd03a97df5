, a1 AS (SELECT country AS level, avg(fatalities - mu) AS e, count(*) AS n FROM tr, mu GROUP BY country),
a2 AS (SELECT t.event_type AS level, avg(t.fatalities - mu - a1.e) AS e, count(*) AS n
       FROM tr t CROSS JOIN mu JOIN a1 ON a1.level = t.country GROUP BY t.event_type),
a3 AS (SELECT t.location AS level, avg(t.fatalities - mu - a1.e - a2.e) AS e, count(*) AS n
       FROM tr t CROSS JOIN mu JOIN a1 ON a1.level = t.country JOIN a2 ON a2.level = t.event_type
       GROUP BY t.location),
a4 AS (SELECT t.actor1 AS level, avg(t.fatalities - mu - a1.e - a2.e - a3.e) AS e, count(*) AS n
       FROM tr t CROSS JOIN mu JOIN a1 ON a1.level = t.country JOIN a2 ON a2.level = t.event_type
       JOIN a3 ON a3.level = t.location GROUP BY t.actor1),
a5 AS (SELECT t.actor2 AS level, avg(t.fatalities - mu - a1.e - a2.e - a3.e - a4.e) AS e, count(*) AS n
       FROM tr t CROSS JOIN mu JOIN a1 ON a1.level = t.country JOIN a2 ON a2.level = t.event_type
       JOIN a3 ON a3.level = t.location JOIN a4 ON a4.level = t.actor1 GROUP BY t.actor2),
grid AS (SELECT i * 0.25 AS penalty FROM range(81) g(i)),
cs AS (SELECT country, sum(fatalities - mu) AS s, count(*) AS n FROM tr, mu GROUP BY country),
sweep AS (
  SELECT g.penalty, sqrt(avg(power(t.fatalities - (mu + coalesce(cs.s / (cs.n + g.penalty), 0)), 2))) AS rmse
  FROM te t CROSS JOIN mu CROSS JOIN grid g LEFT JOIN cs ON cs.country = t.country
  GROUP BY g.penalty),
best AS (SELECT penalty, rmse FROM sweep WHERE rmse IS NOT NULL ORDER BY rmse, penalty LIMIT 1),
b1 AS (SELECT cs.country AS level, cs.s / (cs.n + best.penalty) AS e, cs.n FROM cs, best),
b2 AS (SELECT t.location AS level, avg(t.fatalities - mu - b1.e) AS e, count(*) AS n
       FROM tr t CROSS JOIN mu JOIN b1 ON b1.level = t.country GROUP BY t.location),
b3 AS (SELECT t.actor1 AS level, avg(t.fatalities - mu - b1.e - b2.e) AS e, count(*) AS n
       FROM tr t CROSS JOIN mu JOIN b1 ON b1.level = t.country JOIN b2 ON b2.level = t.location
       GROUP BY t.actor1),
b4 AS (SELECT t.actor2 AS level, avg(t.fatalities - mu - b1.e - b2.e - b3.e) AS e, count(*) AS n
       FROM tr t CROSS JOIN mu JOIN b1 ON b1.level = t.country JOIN b2 ON b2.level = t.location
       JOIN b3 ON b3.level = t.actor1 GROUP BY t.actor2),
scored AS (
  SELECT t.event_id, t.fatalities, mu AS p1,
    mu + coalesce(a1.e, 0) AS p2,
    mu + coalesce(a1.e, 0) + coalesce(a2.e, 0) AS p3,
    mu + coalesce(a1.e, 0) + coalesce(a2.e, 0) + coalesce(a3.e, 0) AS p4,
    mu + coalesce(a1.e, 0) + coalesce(a2.e, 0) + coalesce(a3.e, 0) + coalesce(a4.e, 0) AS p5,
    mu + coalesce(a1.e, 0) + coalesce(a2.e, 0) + coalesce(a3.e, 0) + coalesce(a4.e, 0) + coalesce(a5.e, 0) AS p6,
    mu + coalesce(b1.e, 0) AS p7,
    mu + coalesce(b1.e, 0) + coalesce(b2.e, 0) AS p8,
    mu + coalesce(b1.e, 0) + coalesce(b2.e, 0) + coalesce(b3.e, 0) AS p9,
    mu + coalesce(b1.e, 0) + coalesce(b2.e, 0) + coalesce(b3.e, 0) + coalesce(b4.e, 0) AS p10
  FROM te t CROSS JOIN mu
  LEFT JOIN a1 ON a1.level = t.country LEFT JOIN a2 ON a2.level = t.event_type
  LEFT JOIN a3 ON a3.level = t.location LEFT JOIN a4 ON a4.level = t.actor1
  LEFT JOIN a5 ON a5.level = t.actor2
  LEFT JOIN b1 ON b1.level = t.country LEFT JOIN b2 ON b2.level = t.location
  LEFT JOIN b3 ON b3.level = t.actor1 LEFT JOIN b4 ON b4.level = t.actor2),
long_preds AS (
  SELECT event_id, fatalities, unnest(range(1, 11)) AS step,
         unnest([p1, p2, p3, p4, p5, p6, p7, p8, p9, p10]) AS pred
  FROM scored),
comparison AS (
  SELECT CAST(step AS INTEGER) AS step, sqrt(avg(power(fatalities - pred, 2))) AS rmse
  FROM long_preds GROUP BY step)
