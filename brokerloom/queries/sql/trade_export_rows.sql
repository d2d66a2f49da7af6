-- The kept lines of the trade exports that meet a condition, before repeats are removed.
SELECT *
FROM (
    SELECT
        chunk_start,
        {{fact_field: unique_id}} AS unique_id,
        {{fact_field: position_id}} AS position_id,
        {{fact_field: user_id}} AS user_id,
        {{fact_field: position_created}} AS position_created,
        {{fact_field: position_closed}} AS position_closed,
        {{fact_field: instrument_type}} AS instrument_type,
        {{fact_field: asset}} AS asset,
        {{fact_field: instrument_direction}} AS instrument_direction,
        {{fact_field: total_investment}} AS total_investment,
        {{fact_field: investment_real}} AS investment_real,
        {{fact_field: investment_bonus}} AS investment_bonus,
        {{fact_field: total_volume}} AS total_volume,
        {{fact_field: volume_real}} AS volume_real,
        {{fact_field: volume_bonus}} AS volume_bonus,
        {{fact_field: gross_pnl}} AS gross_pnl,
        {{fact_field: net_pnl_real}} AS net_pnl_real,
        {{fact_field: pnl_bonus}} AS pnl_bonus,
        {{fact_field: total_result}} AS total_result,
        {{fact_field: result_real}} AS result_real,
        {{fact_field: result_bonus}} AS result_bonus,
        {{fact_field: leverage}} AS leverage,
        {{fact_field: state}} AS state,
        {{fact_field: close_reason}} AS close_reason,
        {{fact_field: trading_platform_name}} AS trading_platform_name,
        {{fact_field: trading_platform_group}} AS trading_platform_group,
        {{fact_field: commission}} AS commission,
        {{fact_field: overnight}} AS overnight,
        {{fact_field: custodial}} AS custodial,
        {{fact_field: margin_call}} AS margin_call,
        {{fact_field: dividends}} AS dividends
    FROM {{split_lines}}
    WHERE report = 'trades' AND %1 AND len(fields) <= len(header)
)
WHERE list_count([*COLUMNS(* EXCLUDE (chunk_start))]) > 0
