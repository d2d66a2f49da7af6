-- Raw rows of users with their values typed, and whether the row is sound.
SELECT
    row_id,
    batch_no,
    {{whole_number: raw.id}} AS user_id,
    email,
    phone,
    {{whole_number: raw.aff}} AS aff,
    aff_model,
    afftrack,
    platform,
    first_name,
    last_name,
    {{zoneless_time: raw.registered}} AS registered,
    country,
    currency,
    {{dollar_amount: raw.balance}} AS balance,
    training_currency,
    {{dollar_amount: raw.training_balance}} AS training_balance,
    age,
    gender,
    city,
    {{dollar_amount: raw.pnl}} AS pnl,
    {{dollar_amount: raw.deposits}} AS deposits,
    {{dollar_amount: raw.withdrawals}} AS withdrawals,
    {{whole_number: raw.deposits_count}} AS deposits_count,
    brand,
    android_advertising_id,
    idfa,
    list_bool_and(list_transform(
        [raw.balance, raw.training_balance, raw.pnl, raw.deposits, raw.withdrawals],
        lambda text: text IS NULL OR {{dollar_amount: text}} IS NOT NULL
    ))
    AND (raw.registered IS NULL OR {{zoneless_time: raw.registered}} IS NOT NULL) AS sound
FROM %1 AS raw
