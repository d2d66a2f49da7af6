-- What the user upsert would change.
WITH merged AS {{upsert_users}},
compared AS (
    SELECT w.user_id, w.email, u.user_id IS NULL AS is_new, concat_ws(
        ',',
        CASE WHEN w.email <> coalesce(u.email, '') THEN 'email' END,
        CASE WHEN w.phone <> coalesce(u.phone, '') THEN 'phone' END,
        CASE WHEN w.aff IS DISTINCT FROM u.aff THEN 'aff' END,
        CASE WHEN w.aff_model <> coalesce(u.aff_model, '') THEN 'aff_model' END,
        CASE WHEN w.afftrack <> coalesce(u.afftrack, '') THEN 'afftrack' END,
        CASE WHEN w.platform <> coalesce(u.platform, '') THEN 'platform' END,
        CASE WHEN w.first_name <> coalesce(u.first_name, '') THEN 'first_name' END,
        CASE WHEN w.last_name <> coalesce(u.last_name, '') THEN 'last_name' END,
        CASE WHEN w.registered IS DISTINCT FROM u.registered THEN 'registered' END,
        CASE WHEN w.country <> coalesce(u.country, '') THEN 'country' END,
        CASE WHEN w.currency <> coalesce(u.currency, '') THEN 'currency' END,
        CASE WHEN w.balance IS DISTINCT FROM u.balance THEN 'balance' END,
        CASE WHEN w.training_currency <> coalesce(u.training_currency, '') THEN 'training_currency' END,
        CASE WHEN w.training_balance IS DISTINCT FROM u.training_balance THEN 'training_balance' END,
        CASE WHEN w.age <> coalesce(u.age, '') THEN 'age' END,
        CASE WHEN w.gender <> coalesce(u.gender, '') THEN 'gender' END,
        CASE WHEN w.city <> coalesce(u.city, '') THEN 'city' END,
        CASE WHEN w.pnl IS DISTINCT FROM u.pnl THEN 'pnl' END,
        CASE WHEN w.deposits IS DISTINCT FROM u.deposits THEN 'deposits' END,
        CASE WHEN w.withdrawals IS DISTINCT FROM u.withdrawals THEN 'withdrawals' END,
        CASE WHEN w.deposits_count IS DISTINCT FROM u.deposits_count THEN 'deposits_count' END,
        CASE WHEN w.brand <> coalesce(u.brand, '') THEN 'brand' END,
        CASE WHEN w.android_advertising_id <> coalesce(u.android_advertising_id, '') THEN 'android_advertising_id' END,
        CASE WHEN w.idfa <> coalesce(u.idfa, '') THEN 'idfa' END
    ) AS differing
    FROM {{newest_users}} w LEFT JOIN users u ON u.user_id = w.user_id
)
SELECT
    user_id,
    CASE WHEN is_new THEN 'insert' WHEN differing <> '' THEN 'update' ELSE 'unchanged' END AS change_type,
    CASE WHEN is_new THEN '' ELSE differing END AS changed_columns,
    c.email <> '' AND EXISTS (
        SELECT 1 FROM merged m WHERE lower(m.email) = lower(c.email) AND m.user_id <> c.user_id
    ) AS email_clash
FROM compared c
