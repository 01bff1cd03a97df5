-- include: _ladders
, residuals AS (SELECT CAST(step AS INTEGER) AS step, fatalities - pred AS x FROM long_preds),
span AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 29 AS w FROM residuals),
placed AS (
  SELECT step, CAST(CASE WHEN hi - lo < 1e-9 THEN 0 ELSE ceil(round(x / w, 9) - 0.5) END AS INTEGER) AS bin
  FROM residuals, span),
axis AS (SELECT step, unnest(range(lowest, highest + 1)) AS bin
         FROM (SELECT DISTINCT step FROM placed), (SELECT min(bin) AS lowest, max(bin) AS highest FROM placed))
SELECT a.step, CAST(a.bin AS INTEGER) AS bin,
  round(CASE WHEN hi - lo < 1e-9 THEN lo ELSE (a.bin - 0.5) * w END, 6) + 0.0 AS lo,
  round(CASE WHEN hi - lo < 1e-9 THEN lo ELSE (a.bin + 0.5) * w END, 6) + 0.0 AS hi,
  count(p.bin) AS n
FROM axis a CROSS JOIN span LEFT JOIN placed p ON p.step = a.step AND p.bin = a.bin
GROUP BY a.step, a.bin, span.lo, span.hi, span.w
