-- include: _changes
SELECT kind, sum(copies) AS n_rows, count(*) AS n_changes,
       count(*) FILTER (WHERE status = 'orphan') AS n_orphan,
       count(*) FILTER (WHERE status = 'stale') AS n_stale,
       count(*) FILTER (WHERE status = 'applied') AS n_applied
FROM classified GROUP BY kind
