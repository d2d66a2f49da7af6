-- The winning staged row of each customer.
SELECT * EXCLUDE (row_id, batch_no)
FROM {{storable_users}}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_no DESC, row_id DESC) = 1
