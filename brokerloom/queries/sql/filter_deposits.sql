-- The mobile card and instant-transfer deposits of the report days.
SELECT *
FROM deposits
WHERE lower(transaction_type) = 'deposit'
  AND lower(payment_method) IN ('card', 'instant_transfer')
  AND lower(transaction_platform_group) = 'mobile'
  AND transaction_created::DATE BETWEEN '2025-03-26' AND '2025-05-26'
