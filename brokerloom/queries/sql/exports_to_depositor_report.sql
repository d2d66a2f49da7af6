-- The depositor report of a refreshed warehouse.
WITH users AS {{refreshed_users}}, deposits AS {{refreshed_deposits}}, trades AS {{refreshed_trades}}
SELECT * FROM {{depositor_report}}
ORDER BY total_deposited NULLS FIRST, user_id, affiliate_id NULLS FIRST, registered NULLS FIRST, email NULLS FIRST
