-- include: _events
, model_source AS (SELECT * FROM current_events)
-- include: _model
