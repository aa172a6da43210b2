SELECT row_id, CAST(floor(CAST(('0x' || substr(md5('fold:42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 * 5) AS INTEGER) AS fold
FROM order_lines
WHERE SALES IS NOT NULL AND NOT isnan(SALES) AND NOT (CAST(('0x' || substr(md5('holdout:42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2)
