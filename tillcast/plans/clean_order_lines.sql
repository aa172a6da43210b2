WITH loads AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(ORDERDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
        THEN try_strptime(ORDERDATE, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(ORDERDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(ORDERDATE, '%Y-%m-%d %H:%M:%S')
    END AS ts,
    nullif(lower(trim(CUSTOMERNAME, ' ')), '') AS customer,
    CASE WHEN NOT isnan(PRICEEACH) THEN PRICEEACH END AS price,
    CASE WHEN NOT isnan(SALES) THEN SALES END AS amount
  FROM order_lines
)
SELECT ORDERNUMBER AS order_number, ORDERLINENUMBER AS order_line_number, count(*) AS n_loads,
       arg_max(ts, row_id) FILTER (ts IS NOT NULL) AS order_ts,
       arg_max(customer, row_id) FILTER (customer IS NOT NULL) AS customer_key,
       arg_max(COUNTRY, row_id) FILTER (COUNTRY IS NOT NULL) AS country,
       arg_max(TERRITORY, row_id) FILTER (TERRITORY IS NOT NULL) AS territory,
       arg_max(PRODUCTLINE, row_id) FILTER (PRODUCTLINE IS NOT NULL) AS product_line,
       arg_max(PRODUCTCODE, row_id) FILTER (PRODUCTCODE IS NOT NULL) AS product_code,
       arg_max(STATUS, row_id) FILTER (STATUS IS NOT NULL) AS status,
       arg_max(QUANTITYORDERED, row_id) FILTER (QUANTITYORDERED IS NOT NULL) AS quantity,
       arg_max(price, row_id) FILTER (price IS NOT NULL) AS unit_price,
       arg_max(amount, row_id) FILTER (amount IS NOT NULL) AS order_value
FROM loads GROUP BY 1, 2
