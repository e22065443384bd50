SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      ELSE 'timestamp' END AS data_type
FROM (SELECT row_number() OVER () AS ordinal_position, column_name, column_type AS data_type
      FROM (DESCRIBE SELECT * FROM tickets))
