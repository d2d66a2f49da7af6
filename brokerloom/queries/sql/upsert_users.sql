-- The users table after the upsert.
WITH winners AS {{newest_users}}
SELECT * FROM users WHERE user_id NOT IN (SELECT user_id FROM winners)
UNION ALL
SELECT * FROM winners
