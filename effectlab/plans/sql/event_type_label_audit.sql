-- include: _base
SELECT event_type AS raw_value,
  replace(replace(replace(replace(nullif(nullif(trim(event_type, w), ''), 'NA'),
    'Strategic development', 'Strategic Development'),
    'Violence against civilians', 'Violence Against Civilians'),
    'Battle-no change of territory', 'Battle-No change of territory'),
    'Remote violence', 'Remote Violence') AS clean_value,
  count(*) AS n
FROM current_events, ws GROUP BY event_type, w
