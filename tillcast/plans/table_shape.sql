SELECT count(*) AS n_rows,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'order_lines') AS n_columns
FROM order_lines
