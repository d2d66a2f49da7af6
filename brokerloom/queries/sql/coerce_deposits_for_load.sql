-- The staged cash movements typed by column name.
SELECT
    row_id,
    batch_no,
    coalesce(unique_id, '') AS unique_id,
    coalesce(transaction_id, '') AS transaction_id,
    coalesce(transaction_amount, '') AS transaction_amount,
    {{whole_number: user_id}} AS user_id,
    coalesce(country_name, '') AS country_name,
    coalesce(transaction_type, '') AS transaction_type,
    {{clock_time: transaction_created}} AS transaction_created,
    {{clock_time: transaction_updated}} AS transaction_updated,
    coalesce(paygate, '') AS paygate,
    coalesce(payment_method, '') AS payment_method,
    coalesce(paysystem, '') AS paysystem,
    coalesce(transaction_platform_name, '') AS transaction_platform_name,
    coalesce(transaction_platform_group, '') AS transaction_platform_group,
    coalesce(aff_id, '') AS aff_id,
    coalesce(aff_model, '') AS aff_model,
    coalesce(traffic_group, '') AS traffic_group,
    {{clock_time: registration_date}} AS registration_date,
    coalesce(registration_platform_name, '') AS registration_platform_name,
    coalesce(registration_platform_group, '') AS registration_platform_group
FROM staged_deposits
