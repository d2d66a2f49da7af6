-- Affiliate results per month.
SELECT
    month, count(DISTINCT affiliate_id) AS affiliates, coalesce(sum(deposit_count), 0)::BIGINT AS deposit_count,
    {{cents: deposit_sum}}::DOUBLE AS deposit_sum, {{cents: pnl}}::DOUBLE AS pnl
FROM {{roi_in_range}}
GROUP BY month
ORDER BY month
