-- Raw rows of deposits with their values typed, and whether the row is sound.
SELECT
    row_id,
    batch_no,
    {{whole_number: raw.transaction_id}} AS transaction_id,
    {{dollar_amount: raw.transaction_amount}} AS transaction_amount,
    {{whole_number: raw.user_id}} AS user_id,
    country_name,
    transaction_type,
    {{utc_time: raw.transaction_created}} AS transaction_created,
    {{utc_time: raw.transaction_updated}} AS transaction_updated,
    paygate,
    payment_method,
    paysystem,
    transaction_platform_name,
    transaction_platform_group,
    {{whole_number: raw.aff_id}} AS aff_id,
    aff_model,
    traffic_group,
    {{utc_time: raw.registration_date}} AS registration_date,
    registration_platform_name,
    registration_platform_group,
    list_bool_and(list_transform(
        [raw.transaction_amount],
        lambda text: text IS NULL OR {{dollar_amount: text}} IS NOT NULL
    )) AS sound
FROM %1 AS raw
