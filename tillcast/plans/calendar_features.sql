WITH parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(ORDERDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
        THEN try_strptime(ORDERDATE, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(ORDERDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(ORDERDATE, '%Y-%m-%d %H:%M:%S')
    END AS order_ts
  FROM order_lines
)
SELECT row_id,
       CAST(isodow(order_ts) - 1 AS INTEGER) AS day_of_week,
       CAST(day(order_ts) AS INTEGER) AS day_of_month,
       CAST(month(order_ts) AS INTEGER) AS month,
       CAST(quarter(order_ts) AS INTEGER) AS quarter,
       CAST(year(order_ts) AS INTEGER) AS year,
       CASE WHEN isodow(order_ts) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend
FROM parsed
