-- include: _ladders
SELECT step, CASE step WHEN 1 THEN 'mean' ELSE 'mean + country' END AS method,
       round(rmse, 6) + 0.0 AS rmse
FROM comparison WHERE step <= 2
