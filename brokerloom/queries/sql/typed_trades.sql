-- Raw rows of trades with their values typed, and whether the row is sound.
SELECT
    row_id,
    batch_no,
    {{whole_number: raw.position_id}} AS position_id,
    {{whole_number: raw.user_id}} AS user_id,
    {{utc_time: raw.position_created}} AS position_created,
    {{utc_time: raw.position_closed}} AS position_closed,
    instrument_type,
    asset,
    instrument_direction,
    {{dollar_amount: raw.total_investment}} AS total_investment,
    {{dollar_amount: raw.investment_real}} AS investment_real,
    {{dollar_amount: raw.investment_bonus}} AS investment_bonus,
    {{dollar_amount: raw.total_volume}} AS total_volume,
    {{dollar_amount: raw.volume_real}} AS volume_real,
    {{dollar_amount: raw.volume_bonus}} AS volume_bonus,
    {{dollar_amount: raw.gross_pnl}} AS gross_pnl,
    {{dollar_amount: raw.net_pnl_real}} AS net_pnl_real,
    {{dollar_amount: raw.pnl_bonus}} AS pnl_bonus,
    {{dollar_amount: raw.total_result}} AS total_result,
    {{dollar_amount: raw.result_real}} AS result_real,
    {{dollar_amount: raw.result_bonus}} AS result_bonus,
    {{dollar_amount: raw.leverage}} AS leverage,
    state,
    close_reason,
    trading_platform_name,
    trading_platform_group,
    {{dollar_amount: raw.commission}} AS commission,
    {{dollar_amount: raw.overnight}} AS overnight,
    {{dollar_amount: raw.custodial}} AS custodial,
    {{dollar_amount: raw.margin_call}} AS margin_call,
    {{dollar_amount: raw.dividends}} AS dividends,
    list_bool_and(list_transform(
        [raw.total_investment, raw.investment_real, raw.investment_bonus, raw.total_volume, raw.volume_real,
         raw.volume_bonus, raw.gross_pnl, raw.net_pnl_real, raw.pnl_bonus, raw.total_result,
         raw.result_real, raw.result_bonus, raw.leverage, raw.commission, raw.overnight, raw.custodial,
         raw.margin_call, raw.dividends],
        lambda text: text IS NULL OR {{dollar_amount: text}} IS NOT NULL
    )) AS sound
FROM %1 AS raw
