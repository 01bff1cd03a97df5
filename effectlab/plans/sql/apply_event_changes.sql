-- include: _changes
SELECT * FROM changed_events
