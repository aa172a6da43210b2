WITH source AS (
  SELECT column_name AS feature_name, row_number() OVER (ORDER BY ordinal_position) AS k
  FROM information_schema.columns
  WHERE table_name = 'order_lines'
    AND data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE')
    AND column_name NOT IN ('row_id', 'SALES', 'ORDERDATE', 'CUSTOMERNAME', 'STATUS', 'PRODUCTLINE', 'COUNTRY', 'TERRITORY', 'CONTACTLASTNAME', 'CONTACTFIRSTNAME', 'DEALSIZE', 'ADDRESSLINE1', 'ADDRESSLINE2', 'CITY', 'STATE', 'POSTALCODE')
),
derived(k, feature_name) AS (VALUES
    (1, 'day_of_week'),
    (2, 'day_of_month'),
    (3, 'month'),
    (4, 'quarter'),
    (5, 'year'),
    (6, 'is_weekend'),
    (7, 'is_holiday'),
    (8, 'sales_lag_7'),
    (9, 'sales_lag_30'),
    (10, 'sales_lag_90'),
    (11, 'rolling_7day_mean'),
    (12, 'rolling_30day_std'),
    (13, 'sales_7day_growth'),
    (14, 'sales_30day_growth'),
    (15, 'cust_SALES_mean'),
    (16, 'cust_SALES_median'),
    (17, 'cust_SALES_max'),
    (18, 'cust_SALES_min'),
    (19, 'cust_SALES_std')
)
SELECT CAST(k AS INTEGER) AS position, feature_name FROM source
UNION ALL
SELECT CAST(k + (SELECT count(*) FROM source) AS INTEGER), feature_name FROM derived
