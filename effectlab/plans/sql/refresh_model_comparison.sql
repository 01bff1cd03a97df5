-- include: _events
-- include: _change_ctes
, model_source AS (SELECT * FROM changed_events)
-- include: _model
-- include: _ladder_ctes
SELECT step, 'model ' || step AS method, round(rmse, 6) + 0.0 AS rmse FROM comparison
