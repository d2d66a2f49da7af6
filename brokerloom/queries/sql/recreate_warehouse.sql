-- The columns of a reset warehouse, which are those of the dataset's tables.
SELECT
    table_name, column_name, CAST(ordinal AS INTEGER) AS ordinal,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                     ELSE lower(column_type) END AS data_type,
    CAST(0 AS BIGINT) AS row_count
FROM (
    SELECT 'users' AS table_name, row_number() OVER () AS ordinal, * FROM (DESCRIBE users)
    UNION ALL
    SELECT 'deposits', row_number() OVER (), * FROM (DESCRIBE deposits)
    UNION ALL
    SELECT 'trades', row_number() OVER (), * FROM (DESCRIBE trades)
)
