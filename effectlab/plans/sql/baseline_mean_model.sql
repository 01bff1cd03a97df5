-- include: _base
SELECT round(mu, 6) + 0.0 AS train_mean,
       round((SELECT sqrt(avg(power(fatalities - mu, 2))) FROM te), 6) + 0.0 AS rmse,
       (SELECT count(*) FROM tr) AS n_train, (SELECT count(*) FROM te) AS n_test
FROM mu
