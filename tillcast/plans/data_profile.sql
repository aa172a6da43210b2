WITH summary AS (
  SELECT count(*) AS row_count,
       count(*) FILTER (WHERE row_id IS NULL) AS m0,
       count(*) FILTER (WHERE ORDERNUMBER IS NULL) AS m1,
       count(*) FILTER (WHERE QUANTITYORDERED IS NULL) AS m2,
       count(*) FILTER (WHERE PRICEEACH IS NULL OR isnan(PRICEEACH)) AS m3,
       count(*) FILTER (WHERE ORDERLINENUMBER IS NULL) AS m4,
       count(*) FILTER (WHERE SALES IS NULL OR isnan(SALES)) AS m5,
       count(*) FILTER (WHERE ORDERDATE IS NULL) AS m6,
       count(*) FILTER (WHERE STATUS IS NULL) AS m7,
       count(*) FILTER (WHERE QTR_ID IS NULL) AS m8,
       count(*) FILTER (WHERE MONTH_ID IS NULL) AS m9,
       count(*) FILTER (WHERE YEAR_ID IS NULL) AS m10,
       count(*) FILTER (WHERE PRODUCTLINE IS NULL) AS m11,
       count(*) FILTER (WHERE MSRP IS NULL) AS m12,
       count(*) FILTER (WHERE PRODUCTCODE IS NULL) AS m13,
       count(*) FILTER (WHERE CUSTOMERNAME IS NULL) AS m14,
       count(*) FILTER (WHERE PHONE IS NULL) AS m15,
       count(*) FILTER (WHERE ADDRESSLINE1 IS NULL) AS m16,
       count(*) FILTER (WHERE ADDRESSLINE2 IS NULL) AS m17,
       count(*) FILTER (WHERE CITY IS NULL) AS m18,
       count(*) FILTER (WHERE STATE IS NULL) AS m19,
       count(*) FILTER (WHERE POSTALCODE IS NULL) AS m20,
       count(*) FILTER (WHERE COUNTRY IS NULL) AS m21,
       count(*) FILTER (WHERE TERRITORY IS NULL) AS m22,
       count(*) FILTER (WHERE CONTACTLASTNAME IS NULL) AS m23,
       count(*) FILTER (WHERE CONTACTFIRSTNAME IS NULL) AS m24,
       count(*) FILTER (WHERE DEALSIZE IS NULL) AS m25,
       count(*) FILTER (WHERE loaded_at IS NULL) AS m26
  FROM order_lines
),
missing AS (
  SELECT 1 AS position, 'row_id' AS column_name, m0 AS null_count FROM summary
  UNION ALL SELECT 2 AS position, 'ORDERNUMBER' AS column_name, m1 AS null_count FROM summary
  UNION ALL SELECT 3 AS position, 'QUANTITYORDERED' AS column_name, m2 AS null_count FROM summary
  UNION ALL SELECT 4 AS position, 'PRICEEACH' AS column_name, m3 AS null_count FROM summary
  UNION ALL SELECT 5 AS position, 'ORDERLINENUMBER' AS column_name, m4 AS null_count FROM summary
  UNION ALL SELECT 6 AS position, 'SALES' AS column_name, m5 AS null_count FROM summary
  UNION ALL SELECT 7 AS position, 'ORDERDATE' AS column_name, m6 AS null_count FROM summary
  UNION ALL SELECT 8 AS position, 'STATUS' AS column_name, m7 AS null_count FROM summary
  UNION ALL SELECT 9 AS position, 'QTR_ID' AS column_name, m8 AS null_count FROM summary
  UNION ALL SELECT 10 AS position, 'MONTH_ID' AS column_name, m9 AS null_count FROM summary
  UNION ALL SELECT 11 AS position, 'YEAR_ID' AS column_name, m10 AS null_count FROM summary
  UNION ALL SELECT 12 AS position, 'PRODUCTLINE' AS column_name, m11 AS null_count FROM summary
  UNION ALL SELECT 13 AS position, 'MSRP' AS column_name, m12 AS null_count FROM summary
  UNION ALL SELECT 14 AS position, 'PRODUCTCODE' AS column_name, m13 AS null_count FROM summary
  UNION ALL SELECT 15 AS position, 'CUSTOMERNAME' AS column_name, m14 AS null_count FROM summary
  UNION ALL SELECT 16 AS position, 'PHONE' AS column_name, m15 AS null_count FROM summary
  UNION ALL SELECT 17 AS position, 'ADDRESSLINE1' AS column_name, m16 AS null_count FROM summary
  UNION ALL SELECT 18 AS position, 'ADDRESSLINE2' AS column_name, m17 AS null_count FROM summary
  UNION ALL SELECT 19 AS position, 'CITY' AS column_name, m18 AS null_count FROM summary
  UNION ALL SELECT 20 AS position, 'STATE' AS column_name, m19 AS null_count FROM summary
  UNION ALL SELECT 21 AS position, 'POSTALCODE' AS column_name, m20 AS null_count FROM summary
  UNION ALL SELECT 22 AS position, 'COUNTRY' AS column_name, m21 AS null_count FROM summary
  UNION ALL SELECT 23 AS position, 'TERRITORY' AS column_name, m22 AS null_count FROM summary
  UNION ALL SELECT 24 AS position, 'CONTACTLASTNAME' AS column_name, m23 AS null_count FROM summary
  UNION ALL SELECT 25 AS position, 'CONTACTFIRSTNAME' AS column_name, m24 AS null_count FROM summary
  UNION ALL SELECT 26 AS position, 'DEALSIZE' AS column_name, m25 AS null_count FROM summary
  UNION ALL SELECT 27 AS position, 'loaded_at' AS column_name, m26 AS null_count FROM summary
),
types AS (
  SELECT CAST(ordinal_position AS INTEGER) AS position, CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
         WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DATE' THEN 'date'
         WHEN 'SMALLINT' THEN 'smallint' WHEN 'FLOAT' THEN 'float' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name = 'order_lines'
)
SELECT CAST(m.position AS INTEGER) AS position, m.column_name, t.data_type, m.null_count,
       (SELECT row_count FROM summary) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM types) AS n_columns
FROM missing m JOIN types t USING (position)
