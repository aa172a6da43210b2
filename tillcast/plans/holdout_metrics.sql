WITH parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(ORDERDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
        THEN try_strptime(ORDERDATE, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(ORDERDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(ORDERDATE, '%Y-%m-%d %H:%M:%S')
    END AS order_ts
  FROM order_lines
),
errors AS (
  SELECT row_id, order_ts, SALES AS actual,
         CAST(QUANTITYORDERED AS DOUBLE) * PRICEEACH AS predicted,
         abs(SALES - CAST(QUANTITYORDERED AS DOUBLE) * PRICEEACH) AS error
  FROM parsed
  WHERE SALES IS NOT NULL AND NOT isnan(SALES)
    AND QUANTITYORDERED IS NOT NULL AND PRICEEACH IS NOT NULL AND NOT isnan(PRICEEACH)
)
SELECT count(*) AS n_rows,
       CAST(sum(CAST(error AS DECIMAL(18, 4))) AS DOUBLE) / count(*) AS mae,
       sqrt(CAST(sum(CAST(error AS DECIMAL(19, 4)) * CAST(error AS DECIMAL(19, 4))) AS DOUBLE) / count(*)) AS rmse
FROM errors
