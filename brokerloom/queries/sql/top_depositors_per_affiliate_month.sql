-- Each affiliate's three biggest depositors per month.
SELECT
    month, affiliate_id,
    CAST(row_number() OVER (PARTITION BY month, affiliate_id ORDER BY total DESC, user_id) AS INTEGER) AS place,
    user_id, deposit_count, total::DOUBLE AS total_deposited
FROM (
    SELECT
        {{affiliate_month: transaction_created}} AS month, aff AS affiliate_id, user_id,
        count(*) AS deposit_count, {{sum: paid_in}} AS total
    FROM {{movements}} JOIN users USING (user_id)
    WHERE paid_in IS NOT NULL AND transaction_created IS NOT NULL AND aff IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
