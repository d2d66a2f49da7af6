-- Affiliate results over all months.
SELECT *, printf('$%.2f', deposit_sum) AS deposit_sum_text, printf('$%.2f', pnl) AS pnl_text
FROM (
    SELECT
        count(*) AS record_count, count(DISTINCT affiliate_id) AS affiliates,
        coalesce(sum(deposit_count), 0)::BIGINT AS deposit_count,
        {{cents: deposit_sum}}::DOUBLE AS deposit_sum, {{cents: pnl}}::DOUBLE AS pnl
    FROM {{roi_in_range}}
)
