SELECT row_id, CAST(('0x' || substr(md5('holdout:42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2 AS is_test
FROM order_lines WHERE SALES IS NOT NULL AND NOT isnan(SALES)
