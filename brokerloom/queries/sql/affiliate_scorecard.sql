-- Affiliates ranked by profit.
WITH totals AS (
    SELECT
        affiliate_id, count(*) AS months, coalesce(sum(uniques), 0)::BIGINT AS uniques,
        coalesce(sum(registrations), 0)::BIGINT AS registrations, coalesce(sum(ftd), 0)::BIGINT AS ftd,
        {{total: deposit_sum}}::DOUBLE AS deposit_sum, {{total: our_profit}}::DOUBLE AS our_profit,
        {{total: aff_profit}}::DOUBLE AS aff_profit
    FROM {{current_roi}}
    GROUP BY affiliate_id
)
SELECT
    affiliate_id, program, aff_segment, manager_id, totals.* EXCLUDE (affiliate_id),
    ftd / nullif(registrations, 0) AS ftd_rate, aff_profit / nullif(ftd, 0) AS cost_per_ftd,
    rank() OVER (ORDER BY our_profit DESC) AS profit_rank
FROM totals LEFT JOIN {{current_directory}} ON id = affiliate_id
