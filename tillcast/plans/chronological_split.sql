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
ranked AS (
  SELECT row_id, order_ts, row_number() OVER (ORDER BY order_ts, row_id) AS rn, count(*) OVER () AS n
  FROM parsed WHERE SALES IS NOT NULL AND NOT isnan(SALES) AND order_ts IS NOT NULL
)
SELECT row_id, order_ts, rn > n - ceil(0.2 * n) AS is_test FROM ranked
