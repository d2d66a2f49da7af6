-- The losers table.
SELECT user_id, segment FROM {{segments_as_of: TIMESTAMP '2025-05-31'}} WHERE segment_table = 'losers'
