-- The kept lines of the deposit exports that meet a condition, before repeats are removed.
SELECT *
FROM (
    SELECT
        chunk_start,
        {{fact_field: unique_id}} AS unique_id,
        {{fact_field: transaction_id}} AS transaction_id,
        {{fact_field: transaction_amount}} AS transaction_amount,
        {{fact_field: user_id}} AS user_id,
        {{fact_field: country_name}} AS country_name,
        {{fact_field: transaction_type}} AS transaction_type,
        {{fact_field: transaction_created}} AS transaction_created,
        {{fact_field: transaction_updated}} AS transaction_updated,
        {{fact_field: paygate}} AS paygate,
        {{fact_field: payment_method}} AS payment_method,
        {{fact_field: paysystem}} AS paysystem,
        {{fact_field: transaction_platform_name}} AS transaction_platform_name,
        {{fact_field: transaction_platform_group}} AS transaction_platform_group,
        {{fact_field: aff_id}} AS aff_id,
        {{fact_field: aff_model}} AS aff_model,
        {{fact_field: traffic_group}} AS traffic_group,
        {{fact_field: registration_date}} AS registration_date,
        {{fact_field: registration_platform_name}} AS registration_platform_name,
        {{fact_field: registration_platform_group}} AS registration_platform_group
    FROM {{split_lines}}
    WHERE report = 'deposits' AND %1 AND len(fields) <= len(header)
)
WHERE list_count([*COLUMNS(* EXCLUDE (chunk_start))]) > 0
