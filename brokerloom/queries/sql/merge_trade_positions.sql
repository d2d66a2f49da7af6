-- The trades table with one current row per id. Nulls sort last.
SELECT * EXCLUDE (row_id, batch_no)
FROM (
    SELECT * FROM trades
    UNION ALL BY NAME
    SELECT * FROM {{clean_trades}} WHERE position_id IS NOT NULL AND user_id IN (SELECT user_id FROM users)
)
QUALIFY row_number() OVER (
    PARTITION BY position_id
    ORDER BY
        position_closed IS NOT NULL DESC, batch_no DESC, row_id DESC, user_id DESC, position_created DESC,
        position_closed DESC, instrument_type DESC, asset DESC, instrument_direction DESC,
        total_investment DESC, investment_real DESC, investment_bonus DESC, total_volume DESC,
        volume_real DESC, volume_bonus DESC, gross_pnl DESC, net_pnl_real DESC, pnl_bonus DESC,
        total_result DESC, result_real DESC, result_bonus DESC, leverage DESC, state DESC,
        close_reason DESC, trading_platform_name DESC, trading_platform_group DESC, commission DESC,
        overnight DESC, custodial DESC, margin_call DESC, dividends DESC
) = 1
