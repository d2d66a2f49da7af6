-- Each affiliate's months since its first.
WITH reported AS {{current_roi}},
grid AS (
    SELECT affiliate_id, strftime(unnest(generate_series(start, DATE '2025-05-01', INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM (SELECT affiliate_id, (min(month) || '-01')::DATE AS start FROM reported GROUP BY affiliate_id)
),
filled AS (
    SELECT affiliate_id, month, {{total: deposit_sum}} AS paid, {{total: our_profit}} AS profit
    FROM grid LEFT JOIN reported USING (affiliate_id, month)
    GROUP BY ALL
)
SELECT
    affiliate_id, month, paid::DOUBLE AS deposit_sum, (paid - lag(paid) OVER history)::DOUBLE AS deposit_change,
    paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY month), 0)::DOUBLE AS month_share,
    (sum(profit) OVER history)::DOUBLE AS running_profit
FROM filled
WINDOW history AS (PARTITION BY affiliate_id ORDER BY month)
