, feed AS (SELECT DISTINCT ON (change_id) * FROM event_changes ORDER BY change_id),
copies AS (SELECT change_id, count(*) AS copies FROM event_changes GROUP BY change_id),
classified AS (
  SELECT f.*, lower(trim(f.change_kind)) AS kind, cp.copies,
    CASE WHEN c.event_id IS NULL THEN 'orphan'
         WHEN NOT (f.changed_at > c.recorded_at) THEN 'stale' ELSE 'applied' END AS status
  FROM feed f JOIN copies cp USING (change_id) LEFT JOIN current_events c ON c.event_id = f.event_id),
applied AS (SELECT * FROM classified WHERE status = 'applied' AND kind IN ('update', 'delete')),
folded AS (
  SELECT event_id, max(CASE WHEN kind = 'delete' THEN 1 ELSE 0 END) AS deleted,
    max(changed_at) AS last_change_at, count(*) AS n_changes,
    arg_max(fatalities, (changed_at, change_id)) FILTER (WHERE kind = 'update' AND fatalities IS NOT NULL) AS new_fatalities,
    arg_max(event_type, (changed_at, change_id)) FILTER (WHERE kind = 'update' AND event_type IS NOT NULL) AS new_event_type,
    arg_max(notes, (changed_at, change_id)) FILTER (WHERE kind = 'update' AND notes IS NOT NULL) AS new_notes
  FROM applied GROUP BY event_id),
changed_events AS (
  SELECT c.* REPLACE (coalesce(f.new_fatalities, c.fatalities) AS fatalities,
                      coalesce(f.new_event_type, c.event_type) AS event_type,
                      coalesce(f.new_notes, c.notes) AS notes),
         f.last_change_at, coalesce(f.n_changes, 0) AS n_changes
  FROM current_events c LEFT JOIN folded f USING (event_id)
  WHERE coalesce(f.deleted, 0) = 0)
