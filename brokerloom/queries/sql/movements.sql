-- The deposits table with its type in lower case and its amounts by type.
SELECT
    *,
    lower(transaction_type) AS kind,
    CASE WHEN kind = 'deposit' THEN transaction_amount END AS paid_in,
    CASE WHEN kind = 'withdrawal' THEN transaction_amount END AS paid_out
FROM deposits
