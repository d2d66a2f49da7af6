-- The positions open at each midnight.
WITH positions AS (
    SELECT * FROM trades
    WHERE position_created IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY position_id
        ORDER BY position_closed DESC, position_created DESC, total_volume DESC, user_id DESC, instrument_type DESC
    ) = 1
)
SELECT
    day AS as_of_date, instrument_type, count(*) AS open_positions, count(DISTINCT user_id) AS traders,
    {{total: total_volume}}::DOUBLE AS open_volume
FROM {{days: DATE '2024-08-02', DATE '2025-06-01'}}
JOIN positions ON position_created <= day AND coalesce(position_closed, 'infinity') > day
GROUP BY ALL
