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
SELECT row_id, order_ts, order_ts IS NOT NULL AS date_ok FROM parsed
