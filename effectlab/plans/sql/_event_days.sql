, days AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(event_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_strptime(trim(event_date), '%Y-%m-%d')
         WHEN regexp_full_match(trim(event_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN try_strptime(trim(event_date), '%d/%m/%Y') END AS day
  FROM conflict_events)
