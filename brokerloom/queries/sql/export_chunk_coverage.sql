-- The outcome of every expected five-day chunk.
WITH expected AS (
    SELECT unnest(['deposits', 'trades']) AS report, day AS chunk_start, least(day + 4, DATE '2025-05-31') AS chunk_end
    FROM {{days: DATE '2024-08-01', DATE '2025-05-31'}}
    WHERE (day - DATE '2024-08-01') % 5 = 0
),
downloads AS (
    SELECT report, chunk_start, count(*) AS files, max(length(header_text)) AS longest FROM export_files GROUP BY ALL
),
kept AS (
    SELECT 'deposits' AS report, chunk_start, count(*) AS lines FROM {{deposit_export_rows: chunk_start BETWEEN '2024-08-01' AND '2025-05-31'}} GROUP BY ALL
    UNION ALL
    SELECT 'trades', chunk_start, count(*) FROM {{trade_export_rows: chunk_start BETWEEN '2024-08-01' AND '2025-05-31'}} GROUP BY ALL
)
SELECT
    report, chunk_start, chunk_end, coalesce(files, 0) AS attempts, coalesce(lines, 0) AS data_rows,
    CASE WHEN lines > 0 THEN 'data' WHEN longest > 0 THEN 'empty' ELSE 'failed' END AS status
FROM expected LEFT JOIN downloads USING (report, chunk_start) LEFT JOIN kept USING (report, chunk_start)
