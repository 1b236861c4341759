-- Numeric, categorical or other kind of every column of the student table, by type.
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
  CASE WHEN column_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE')
         OR column_type LIKE 'DECIMAL%' THEN 'numeric'
       WHEN column_type IN ('VARCHAR', 'BOOLEAN') THEN 'categorical'
       ELSE 'other' END AS kind
FROM (DESCRIBE students)
