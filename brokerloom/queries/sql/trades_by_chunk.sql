-- Trade totals per five-day period.
SELECT
    chunk_start, chunk_end, count(position_created) AS trade_count, count(DISTINCT user_id) AS traders,
    {{total: total_investment}}::DOUBLE AS invested, {{total: gross_pnl}}::DOUBLE AS gross_pnl
FROM (
    SELECT min(day) AS chunk_start, max(day) AS chunk_end
    FROM {{days: DATE '2024-08-01', DATE '2025-05-28'}}
    GROUP BY (day - DATE '2024-08-01') // 5
)
LEFT JOIN trades ON position_created::DATE BETWEEN chunk_start AND chunk_end
GROUP BY chunk_start, chunk_end
