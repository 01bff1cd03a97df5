-- include: _ladders
SELECT penalty, round(rmse, 6) + 0.0 AS rmse FROM best
