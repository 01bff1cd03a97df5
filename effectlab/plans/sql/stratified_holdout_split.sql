-- include: _base
SELECT event_id, stratum, is_test FROM split
