-- include: _events
, dated AS (
  SELECT country, fatalities, nullif(nullif(trim(actor1, w), ''), 'NA') AS x, nullif(nullif(trim(actor2, w), ''), 'NA') AS y,
    CAST(CASE WHEN regexp_full_match(trim(event_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(event_date), '%Y-%m-%d')
      WHEN regexp_full_match(trim(event_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(event_date), '%d/%m/%Y') END AS DATE) AS day
  FROM current_events, ws),
fights AS (
  SELECT country, least(x, y) AS actor_a, greatest(x, y) AS actor_b, day, fatalities
  FROM dated WHERE x IS NOT NULL AND y IS NOT NULL AND day IS NOT NULL),
spells AS (
  SELECT *, coalesce(day - lag(day) OVER (PARTITION BY country, actor_a, actor_b ORDER BY day) > 30, true) AS starts FROM fights),
numbered AS (
  SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (PARTITION BY country, actor_a, actor_b ORDER BY day ROWS UNBOUNDED PRECEDING) AS INTEGER) AS episode
  FROM (SELECT country, actor_a, actor_b, day, bool_or(starts) AS starts, count(*) AS n, sum(fatalities) AS total FROM spells GROUP BY ALL))
SELECT country, actor_a, actor_b, episode, min(day) AS start_day, max(day) AS end_day, CAST(sum(n) AS BIGINT) AS n_events,
  CAST(coalesce(sum(total), 0) AS BIGINT) AS total_fatalities
FROM numbered GROUP BY country, actor_a, actor_b, episode
