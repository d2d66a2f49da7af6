-- Totals and settlement times per payment channel.
SELECT
    * EXCLUDE (waits),
    waits[(len(waits) + 1) // 2] AS median_wait,
    waits[(len(waits) * 95 + 99) // 100] AS p95_wait
FROM (
    SELECT
        kind AS transaction_type, paygate, payment_method, count(*) AS movements,
        count(DISTINCT user_id) AS user_count, {{sum: transaction_amount}}::DOUBLE AS amount_sum,
        list(wait ORDER BY wait) FILTER (wait >= 0) AS waits
    FROM (SELECT *, (epoch_us(transaction_updated) - epoch_us(transaction_created)) / 1e6 AS wait FROM {{movements}})
    WHERE kind IN ('deposit', 'withdrawal')
    GROUP BY kind, paygate, payment_method
)
