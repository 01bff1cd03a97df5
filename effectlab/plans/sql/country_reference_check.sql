-- include: _base
SELECT c.event_id, c.gwno, c.country,
       CASE WHEN k.gwno IS NULL THEN 'unknown_gwno' ELSE 'name_mismatch' END AS reason
FROM current_events c LEFT JOIN countries k ON k.gwno = c.gwno
WHERE k.gwno IS NULL OR k.country IS DISTINCT FROM c.country
