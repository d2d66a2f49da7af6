-- What becomes of each staged trade.
SELECT
    row_id,
    CASE WHEN NOT sound THEN 'bad_value'
         WHEN position_id IS NULL OR user_id IS NULL THEN 'missing_id'
         WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
         ELSE 'loaded' END AS outcome,
    position_id, user_id, position_created
FROM {{typed_trades: staged_trades}}
