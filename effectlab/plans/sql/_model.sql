, trimmed AS (
  SELECT c.event_id,
    nullif(nullif(trim(actor1, w), ''), 'NA') AS actor1,
    nullif(nullif(trim(actor2, w), ''), 'NA') AS actor2,
    nullif(nullif(trim(admin1, w), ''), 'NA') AS admin1,
    nullif(nullif(trim(admin2, w), ''), 'NA') AS admin2,
    nullif(nullif(trim(country, w), ''), 'NA') AS country,
    nullif(nullif(trim(event_date, w), ''), 'NA') AS event_date,
    replace(replace(replace(replace(nullif(nullif(trim(event_type, w), ''), 'NA'),
      'Strategic development', 'Strategic Development'),
      'Violence against civilians', 'Violence Against Civilians'),
      'Battle-no change of territory', 'Battle-No change of territory'),
      'Remote violence', 'Remote Violence') AS event_type,
    fatalities,
    nullif(nullif(trim(location, w), ''), 'NA') AS location,
    year
  FROM model_source c, ws),
complete AS (
  SELECT * FROM trimmed
  WHERE actor1 IS NOT NULL AND actor2 IS NOT NULL AND admin1 IS NOT NULL AND admin2 IS NOT NULL
    AND country IS NOT NULL AND event_date IS NOT NULL AND event_type IS NOT NULL
    AND fatalities IS NOT NULL AND location IS NOT NULL AND year IS NOT NULL),
model_table AS (SELECT * FROM complete WHERE fatalities < 40),
qb AS (SELECT list_sort(list_distinct(quantile_cont(fatalities, [0, 0.25, 0.5, 0.75, 1]))) AS q
       FROM model_table),
strat AS (
  SELECT m.*,
    CAST(len(list_filter(list_slice(q, 2, len(q) - 1), lambda b: b < m.fatalities)) AS INTEGER) AS stratum,
    md5('1:' || CAST(m.event_id AS VARCHAR)) AS dg
  FROM model_table m, qb),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY dg, event_id) AS rn,
         count(*) OVER (PARTITION BY stratum) AS ns
  FROM strat),
split AS (SELECT * EXCLUDE (dg, rn, ns), rn <= (ns + 9) // 10 AS is_test FROM ranked),
tr AS (SELECT * FROM split WHERE NOT is_test),
te AS (SELECT * FROM split WHERE is_test),
mu AS (SELECT avg(fatalities) AS mu FROM tr)
