-- The trades table after the append.
SELECT * FROM {{trades_with_appended: users}}
