-- include: _ladders
, h2 AS (SELECT t.event_type AS level, avg(t.fatalities - mu - coalesce(a1.e, 0)) AS e, count(*) AS n
       FROM te t CROSS JOIN mu LEFT JOIN a1 ON a1.level = t.country GROUP BY t.event_type),
h3 AS (SELECT t.location AS level, avg(t.fatalities - mu - coalesce(a1.e, 0) - h2.e) AS e, count(*) AS n
       FROM te t CROSS JOIN mu LEFT JOIN a1 ON a1.level = t.country JOIN h2 ON h2.level = t.event_type
       GROUP BY t.location),
h4 AS (SELECT t.actor1 AS level, avg(t.fatalities - mu - coalesce(a1.e, 0) - h2.e - h3.e) AS e, count(*) AS n
       FROM te t CROSS JOIN mu LEFT JOIN a1 ON a1.level = t.country JOIN h2 ON h2.level = t.event_type
       JOIN h3 ON h3.level = t.location GROUP BY t.actor1),
h5 AS (SELECT t.actor2 AS level, avg(t.fatalities - mu - coalesce(a1.e, 0) - h2.e - h3.e - h4.e) AS e, count(*) AS n
       FROM te t CROSS JOIN mu LEFT JOIN a1 ON a1.level = t.country JOIN h2 ON h2.level = t.event_type
       JOIN h3 ON h3.level = t.location JOIN h4 ON h4.level = t.actor1 GROUP BY t.actor2),
g2 AS (SELECT t.location AS level, avg(t.fatalities - mu - coalesce(b1.e, 0)) AS e, count(*) AS n
       FROM te t CROSS JOIN mu LEFT JOIN b1 ON b1.level = t.country GROUP BY t.location),
g3 AS (SELECT t.actor1 AS level, avg(t.fatalities - mu - coalesce(b1.e, 0) - g2.e) AS e, count(*) AS n
       FROM te t CROSS JOIN mu LEFT JOIN b1 ON b1.level = t.country JOIN g2 ON g2.level = t.location
       GROUP BY t.actor1),
g4 AS (SELECT t.actor2 AS level, avg(t.fatalities - mu - coalesce(b1.e, 0) - g2.e - g3.e) AS e, count(*) AS n
       FROM te t CROSS JOIN mu LEFT JOIN b1 ON b1.level = t.country JOIN g2 ON g2.level = t.location
       JOIN g3 ON g3.level = t.actor1 GROUP BY t.actor2),
hscored AS (
  SELECT t.event_id, t.fatalities, mu AS p1,
    mu + coalesce(a1.e, 0) AS p2,
    mu + coalesce(a1.e, 0) + h2.e AS p3,
    mu + coalesce(a1.e, 0) + h2.e + h3.e AS p4,
    mu + coalesce(a1.e, 0) + h2.e + h3.e + h4.e AS p5,
    mu + coalesce(a1.e, 0) + h2.e + h3.e + h4.e + h5.e AS p6,
    mu + coalesce(b1.e, 0) AS p7,
    mu + coalesce(b1.e, 0) + g2.e AS p8,
    mu + coalesce(b1.e, 0) + g2.e + g3.e AS p9,
    mu + coalesce(b1.e, 0) + g2.e + g3.e + g4.e AS p10
  FROM te t CROSS JOIN mu
  LEFT JOIN a1 ON a1.level = t.country LEFT JOIN h2 ON h2.level = t.event_type
  LEFT JOIN h3 ON h3.level = t.location LEFT JOIN h4 ON h4.level = t.actor1
  LEFT JOIN h5 ON h5.level = t.actor2
  LEFT JOIN b1 ON b1.level = t.country LEFT JOIN g2 ON g2.level = t.location
  LEFT JOIN g3 ON g3.level = t.actor1 LEFT JOIN g4 ON g4.level = t.actor2),
hcomparison AS (
  SELECT CAST(step AS INTEGER) AS step, sqrt(avg(power(fatalities - pred, 2))) AS rmse FROM (
    SELECT fatalities, unnest(range(1, 11)) AS step,
           unnest([p1, p2, p3, p4, p5, p6, p7, p8, p9, p10]) AS pred FROM hscored)
  GROUP BY step)
