-- include: _base
SELECT event_id, actor1, actor2, admin1, admin2, country, event_date, event_type, fatalities,
       location, year
FROM model_table
