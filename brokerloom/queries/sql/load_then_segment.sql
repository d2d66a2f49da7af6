-- All labels after every staged batch is loaded.
WITH merged_users AS {{upsert_users}},
all_deposits AS {{append_deposits}},
all_trades AS {{trades_with_appended: merged_users}}
SELECT * FROM (
    WITH users AS (FROM merged_users), deposits AS (FROM all_deposits), trades AS (FROM all_trades)
    SELECT user_id, segment, segment_table, email
    FROM {{segments_as_of: TIMESTAMP '2025-06-11'}} JOIN users USING (user_id)
)
