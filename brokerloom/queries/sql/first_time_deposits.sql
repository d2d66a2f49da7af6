-- Each customer's first deposit.
WITH paid AS (SELECT * FROM {{movements}} WHERE kind = 'deposit' AND transaction_created IS NOT NULL),
earliest AS (
    SELECT * FROM paid
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY transaction_created, transaction_id, transaction_amount DESC NULLS LAST
    ) = 1
)
SELECT
    user_id, aff AS affiliate_id, transaction_id, transaction_created, transaction_amount,
    floor((epoch_us(transaction_created) - epoch_us(registered)) / 1e6)::BIGINT AS seconds_to_deposit,
    (
        SELECT min(p.transaction_created) FROM paid p
        WHERE p.user_id = e.user_id AND p.transaction_id <> e.transaction_id
    ) AS second_deposit
FROM earliest e JOIN users USING (user_id)
