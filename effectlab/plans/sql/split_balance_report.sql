-- include: _base
SELECT stratum, count(*) AS n_rows, count(*) FILTER (WHERE is_test) AS n_test,
       count(*) FILTER (WHERE NOT is_test) AS n_train, min(fatalities) AS min_fatalities,
       max(fatalities) AS max_fatalities
FROM split GROUP BY stratum
