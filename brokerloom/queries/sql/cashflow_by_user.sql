-- Each customer's deposits and withdrawals in the report period.
SELECT
    user_id,
    count(*) FILTER (kind = 'deposit') AS deposit_count,
    {{sum: if(kind = 'deposit', paid_in, 0)}}::DOUBLE AS total_deposited,
    count(*) FILTER (kind = 'withdrawal') AS withdrawal_count,
    {{sum: if(kind = 'withdrawal', paid_out, 0)}}::DOUBLE AS total_withdrawn
FROM {{movements}}
WHERE transaction_created BETWEEN '2025-03-26' AND '2025-05-26'
GROUP BY user_id
