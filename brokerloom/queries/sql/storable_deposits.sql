-- The clean staged deposits that have their ids, with null text as empty text.
SELECT * REPLACE (
    coalesce(country_name, '') AS country_name,
    coalesce(transaction_type, '') AS transaction_type,
    coalesce(paygate, '') AS paygate,
    coalesce(payment_method, '') AS payment_method,
    coalesce(paysystem, '') AS paysystem,
    coalesce(transaction_platform_name, '') AS transaction_platform_name,
    coalesce(transaction_platform_group, '') AS transaction_platform_group,
    coalesce(aff_model, '') AS aff_model,
    coalesce(traffic_group, '') AS traffic_group,
    coalesce(registration_platform_name, '') AS registration_platform_name,
    coalesce(registration_platform_group, '') AS registration_platform_group
)
FROM {{clean_deposits}}
WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL
