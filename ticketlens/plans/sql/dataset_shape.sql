SELECT count(*) AS n_rows, CAST(11 AS INTEGER) AS n_columns FROM tickets
