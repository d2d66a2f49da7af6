-- Referrals and cash per programme, per manager and overall.
SELECT
    CASE grouping(manager_id, program) WHEN 0 THEN 'program' WHEN 1 THEN 'manager' ELSE 'total' END AS level,
    manager_id, program, count(DISTINCT id) AS affiliates, count(DISTINCT u.user_id) AS referred_users,
    count(DISTINCT u.user_id) FILTER (kind = 'deposit') AS depositors,
    {{total: paid_in}}::DOUBLE AS total_deposited, {{total: paid_out}}::DOUBLE AS total_withdrawn
FROM {{current_directory}}
LEFT JOIN users u ON u.aff = id
LEFT JOIN {{movements}} m ON m.user_id = u.user_id
GROUP BY ROLLUP (manager_id, program)
