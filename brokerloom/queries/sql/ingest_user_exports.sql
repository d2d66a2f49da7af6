-- The raw snapshot of the customer exports.
SELECT
    {{user_field: 'id'}} AS id,
    {{user_field: 'email'}} AS email,
    {{user_field: 'phone'}} AS phone,
    {{user_field: 'aff'}} AS aff,
    {{user_field: 'aff_model'}} AS aff_model,
    {{user_field: 'afftrack'}} AS afftrack,
    {{user_field: 'platform'}} AS platform,
    {{user_field: 'first_name'}} AS first_name,
    {{user_field: 'last_name'}} AS last_name,
    {{user_field: 'registered'}} AS registered,
    {{user_field: 'country'}} AS country,
    {{user_field: 'currency'}} AS currency,
    {{user_field: 'balance'}} AS balance,
    {{user_field: 'training_currency'}} AS training_currency,
    {{user_field: 'training_balance'}} AS training_balance,
    {{user_field: 'age'}} AS age,
    {{user_field: 'gender'}} AS gender,
    {{user_field: 'city'}} AS city,
    {{user_field: 'pnl'}} AS pnl,
    {{user_field: 'deposits'}} AS deposits,
    {{user_field: 'withdrawals'}} AS withdrawals,
    {{user_field: 'deposits_count'}} AS deposits_count,
    {{user_field: 'brand'}} AS brand,
    {{user_field: 'android_advertising_id'}} AS android_advertising_id,
    {{user_field: 'idfa'}} AS idfa
FROM {{user_export_lines}}
