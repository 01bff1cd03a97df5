WITH ws AS (SELECT ' ' || chr(9) || chr(13) || chr(10) AS w),
d AS (SELECT DISTINCT * FROM conflict_events),
ver AS (SELECT event_id, count(*) AS n_versions, max(recorded_at) AS last_at FROM d GROUP BY event_id),
top AS (SELECT d.* FROM d JOIN ver USING (event_id) WHERE d.recorded_at = ver.last_at),
single AS (SELECT event_id FROM top GROUP BY event_id HAVING count(*) = 1),
current_events AS (
  SELECT top.*, ver.n_versions FROM top JOIN single USING (event_id) JOIN ver USING (event_id))
