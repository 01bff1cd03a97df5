-- include: _base
SELECT count(*) AS n_rows, CAST(10 AS INTEGER) AS n_columns FROM tr
