-- include: _ladders
SELECT step, 'model ' || step AS method, round(rmse, 6) + 0.0 AS rmse FROM comparison
