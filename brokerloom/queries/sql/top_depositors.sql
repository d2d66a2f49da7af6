-- The 100 biggest depositors of the depositor report.
SELECT CAST(row_number() OVER (ORDER BY total_deposited DESC NULLS LAST, user_id) AS INTEGER) AS place, *
FROM {{depositor_report}}
QUALIFY place <= 100
ORDER BY place
