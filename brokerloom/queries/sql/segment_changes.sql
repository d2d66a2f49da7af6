-- The labels that hold at exactly one of two moments.
SELECT user_id, segment, any_value(movement) AS movement
FROM (
    SELECT *, 'left' AS movement FROM {{segments_as_of: TIMESTAMP '2025-05-24'}}
    UNION ALL
    SELECT *, 'entered' FROM {{segments_as_of: TIMESTAMP '2025-05-31'}}
)
GROUP BY user_id, segment
HAVING count(*) = 1
