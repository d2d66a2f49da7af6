-- The affiliate system's figures beside the warehouse's.
SELECT
    month, affiliate_id, r.ftd AS reported_ftd, c.ftd AS computed_ftd,
    r.deposit_sum AS reported_deposit_sum, c.deposit_sum AS computed_deposit_sum,
    r.pnl AS reported_pnl, c.pnl AS computed_pnl,
    CASE WHEN c.month IS NULL THEN 'only_reported'
         WHEN r.month IS NULL THEN 'only_computed'
         WHEN r.ftd = c.ftd
          AND abs(r.deposit_sum::DECIMAL(38, 6) - c.deposit_sum::DECIMAL(38, 6)) < 0.01
          AND abs(r.pnl::DECIMAL(38, 6) - c.pnl::DECIMAL(38, 6)) < 0.01 THEN 'match'
         ELSE 'mismatch' END AS status
FROM {{current_roi}} r FULL JOIN {{affiliate_month_from_facts}} c USING (month, affiliate_id)
