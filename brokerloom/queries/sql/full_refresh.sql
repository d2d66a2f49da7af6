-- The control totals of a refreshed warehouse.
SELECT
    table_name, CAST(event_time AS DATE) AS event_date, count(*) AS row_count,
    count(DISTINCT record_id) AS id_count, {{sum: amount}}::DOUBLE AS amount_sum
FROM {{full_refresh_restart}}
GROUP BY ALL
