-- All customers, numbered from the newest registration.
SELECT row_number() OVER (ORDER BY registered DESC NULLS LAST, user_id) AS row_no, * FROM users
