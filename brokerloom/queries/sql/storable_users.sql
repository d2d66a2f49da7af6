-- The clean staged users that have their ids, with null text as empty text.
SELECT * REPLACE (
    coalesce(email, '') AS email,
    coalesce(phone, '') AS phone,
    coalesce(aff_model, '') AS aff_model,
    coalesce(afftrack, '') AS afftrack,
    coalesce(platform, '') AS platform,
    coalesce(first_name, '') AS first_name,
    coalesce(last_name, '') AS last_name,
    coalesce(country, '') AS country,
    coalesce(currency, '') AS currency,
    coalesce(training_currency, '') AS training_currency,
    coalesce(age, '') AS age,
    coalesce(gender, '') AS gender,
    coalesce(city, '') AS city,
    coalesce(brand, '') AS brand,
    coalesce(android_advertising_id, '') AS android_advertising_id,
    coalesce(idfa, '') AS idfa
)
FROM {{clean_users}}
WHERE user_id IS NOT NULL
