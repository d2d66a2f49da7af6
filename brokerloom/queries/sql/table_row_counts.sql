-- The number of rows in each table.
SELECT
    unnest(['users', 'deposits', 'trades']) AS table_name,
    unnest([(SELECT count(*) FROM users), (SELECT count(*) FROM deposits), (SELECT count(*) FROM trades)]) AS row_count
