-- include: _base
, all_rows AS (SELECT event_id, count(*) AS n_rows, min(recorded_at) AS first_recorded_at,
                      max(recorded_at) AS last_recorded_at
               FROM conflict_events GROUP BY event_id HAVING count(*) >= 2),
tops AS (SELECT event_id, count(*) AS n_top FROM top GROUP BY event_id),
dv AS (SELECT event_id, count(*) AS n_distinct, count(DISTINCT fatalities) AS n_fatality_values
       FROM d GROUP BY event_id)
SELECT a.event_id, a.n_rows, dv.n_distinct, dv.n_fatality_values, a.first_recorded_at,
       a.last_recorded_at, tops.n_top > 1 AS conflicted
FROM all_rows a JOIN dv USING (event_id) JOIN tops USING (event_id)
