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
),
per_week AS (
  SELECT CAST(order_ts AS DATE) + CAST(7 - isodow(order_ts) AS INTEGER) AS week_end,
         CAST(sum(CAST(error AS DECIMAL(18, 4))) AS DOUBLE) / count(*) AS mean_error,
         count(*) AS n_rows
  FROM errors WHERE order_ts IS NOT NULL GROUP BY 1
),
weeks AS (
  SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
  FROM per_week
),
weekly AS (
  SELECT w.week_end, p.mean_error, coalesce(p.n_rows, 0) AS n_rows
  FROM weeks w LEFT JOIN per_week p USING (week_end)
),
overall AS (SELECT 2.0 * CAST(sum(CAST(error AS DECIMAL(18, 4))) AS DOUBLE) / count(*) AS threshold FROM errors)
SELECT week_end, mean_error, threshold, mean_error > threshold AS alert
FROM weekly, overall WHERE n_rows > 0
