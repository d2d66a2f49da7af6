-- Account groups, by following every link from every account.
WITH RECURSIVE held AS (
    SELECT user_id, name, lower(trim(value, ' ')) AS identifier
    FROM users UNPIVOT (value FOR name IN (email, phone, android_advertising_id, idfa))
    WHERE NOT regexp_full_match(identifier, '[0-]*')
),
links AS (SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM held a JOIN held b USING (name, identifier)),
reach(user_id, member) AS (
    SELECT user_id, user_id FROM users
    UNION
    SELECT user_id, other FROM reach JOIN links ON one = member
)
SELECT r.user_id, min(member) AS group_id, count(*) AS group_size, count(DISTINCT aff) AS affiliates
FROM reach r JOIN users u ON u.user_id = member
GROUP BY r.user_id
