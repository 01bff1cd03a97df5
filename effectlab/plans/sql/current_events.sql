-- include: _base
SELECT * FROM current_events
