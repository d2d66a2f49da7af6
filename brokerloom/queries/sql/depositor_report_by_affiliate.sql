-- The depositor report per affiliate.
SELECT
    affiliate_id,
    count(*) AS user_count,
    sum(r.deposit_count)::BIGINT AS deposit_count,
    {{total: r.total_deposited}}::DOUBLE AS total_deposited,
    sum(r.withdrawal_count)::BIGINT AS withdrawal_count,
    {{total: r.total_withdrawn}}::DOUBLE AS total_withdrawn,
    {{total: r.pnl}}::DOUBLE AS pnl,
    first(user_id ORDER BY r.total_deposited DESC NULLS LAST, user_id) AS top_user_id,
    max(r.total_deposited) / nullif({{total: r.total_deposited}}::DOUBLE, 0) AS top_share
FROM {{depositor_report}} r
GROUP BY affiliate_id
