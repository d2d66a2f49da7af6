-- Daily cash totals per affiliate over the distinct movements.
SELECT
    transaction_created::DATE AS event_date, aff_id,
    count(*) FILTER (kind = 'deposit') AS deposit_count, {{total: paid_in}}::DOUBLE AS total_deposited,
    count(*) FILTER (kind = 'withdrawal') AS withdrawal_count, {{total: paid_out}}::DOUBLE AS total_withdrawn
FROM (SELECT DISTINCT * FROM {{movements}} WHERE transaction_created IS NOT NULL)
GROUP BY ALL
