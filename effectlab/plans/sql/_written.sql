-- include: _ladders
, w2 AS (SELECT t.event_type AS level,
         CASE WHEN count(a1.e) = count(*) THEN avg(t.fatalities - mu - a1.e) END AS e, count(*) AS n
       FROM te t CROSS JOIN mu LEFT JOIN a1 ON a1.level = t.country GROUP BY t.event_type),
w3 AS (SELECT t.location AS level,
         CASE WHEN count(a1.e + w2.e) = count(*) THEN avg(t.fatalities - mu - a1.e - w2.e) END AS e, count(*) AS n
       FROM te t CROSS JOIN mu LEFT JOIN a1 ON a1.level = t.country LEFT JOIN w2 ON w2.level = t.event_type
       GROUP BY t.location),
w4 AS (SELECT t.actor1 AS level,
         CASE WHEN count(a1.e + w2.e + w3.e) = count(*) THEN avg(t.fatalities - mu - a1.e - w2.e - w3.e) END AS e,
         count(*) AS n
       FROM te t CROSS JOIN mu LEFT JOIN a1 ON a1.level = t.country LEFT JOIN w2 ON w2.level = t.event_type
       LEFT JOIN w3 ON w3.level = t.location GROUP BY t.actor1),
w5 AS (SELECT t.actor2 AS level,
         CASE WHEN count(a1.e + w2.e + w3.e + w4.e) = count(*)
              THEN avg(t.fatalities - mu - a1.e - w2.e - w3.e - w4.e) END AS e, count(*) AS n
       FROM te t CROSS JOIN mu LEFT JOIN a1 ON a1.level = t.country LEFT JOIN w2 ON w2.level = t.event_type
       LEFT JOIN w3 ON w3.level = t.location LEFT JOIN w4 ON w4.level = t.actor1 GROUP BY t.actor2),
v2 AS (SELECT t.location AS level,
         CASE WHEN count(b1.e) = count(*) THEN avg(t.fatalities - mu - b1.e) END AS e, count(*) AS n
       FROM te t CROSS JOIN mu LEFT JOIN b1 ON b1.level = t.country GROUP BY t.location),
-- The analysis's doubled minus: the location effect is added in the actor 1 residual.
v3 AS (SELECT t.actor1 AS level,
         CASE WHEN count(b1.e + v2.e) = count(*) THEN avg(t.fatalities - mu - b1.e + v2.e) END AS e, count(*) AS n
       FROM te t CROSS JOIN mu LEFT JOIN b1 ON b1.level = t.country LEFT JOIN v2 ON v2.level = t.location
       GROUP BY t.actor1),
v4 AS (SELECT t.actor2 AS level,
         CASE WHEN count(b1.e + v2.e + v3.e) = count(*) THEN avg(t.fatalities - mu - b1.e - v2.e - v3.e) END AS e,
         count(*) AS n
       FROM te t CROSS JOIN mu LEFT JOIN b1 ON b1.level = t.country LEFT JOIN v2 ON v2.level = t.location
       LEFT JOIN v3 ON v3.level = t.actor1 GROUP BY t.actor2),
wscored AS (
  SELECT t.event_id, t.fatalities, mu AS p1,
    mu + a1.e AS p2, mu + a1.e + w2.e AS p3, mu + a1.e + w2.e + w3.e AS p4,
    mu + a1.e + w2.e + w3.e + w4.e AS p5, mu + a1.e + w2.e + w3.e + w4.e + w5.e AS p6,
    mu + b1.e AS p7, mu + b1.e + v2.e AS p8, mu + b1.e + v2.e + v3.e AS p9,
    mu + b1.e + v2.e + v3.e + v4.e AS p10
  FROM te t CROSS JOIN mu
  LEFT JOIN a1 ON a1.level = t.country LEFT JOIN w2 ON w2.level = t.event_type
  LEFT JOIN w3 ON w3.level = t.location LEFT JOIN w4 ON w4.level = t.actor1
  LEFT JOIN w5 ON w5.level = t.actor2
  LEFT JOIN b1 ON b1.level = t.country LEFT JOIN v2 ON v2.level = t.location
  LEFT JOIN v3 ON v3.level = t.actor1 LEFT JOIN v4 ON v4.level = t.actor2),
wcomparison AS (
  SELECT CAST(step AS INTEGER) AS step,
         CASE WHEN count(pred) = count(*) THEN sqrt(avg(power(fatalities - pred, 2))) END AS rmse FROM (
    SELECT fatalities, unnest(range(1, 11)) AS step,
           unnest([p1, p2, p3, p4, p5, p6, p7, p8, p9, p10]) AS pred FROM wscored)
  GROUP BY step)
