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
days AS (SELECT DISTINCT CAST(holiday_date AS TIMESTAMP) AS midnight FROM holiday_calendar)
SELECT row_id,
       CASE WHEN order_ts IN (TIMESTAMP '2003-12-25 00:00:00', TIMESTAMP '2004-12-25 00:00:00',
                              TIMESTAMP '2005-12-25 00:00:00', TIMESTAMP '2003-07-04 00:00:00',
                              TIMESTAMP '2004-07-04 00:00:00', TIMESTAMP '2005-07-04 00:00:00')
            THEN 1 ELSE 0 END AS is_holiday_default,
       CASE WHEN d.midnight IS NOT NULL THEN 1 ELSE 0 END AS is_holiday_calendar
FROM parsed LEFT JOIN days d ON d.midnight = parsed.order_ts
