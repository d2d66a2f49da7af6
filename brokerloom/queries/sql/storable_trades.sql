-- The clean staged trades that have their ids, with null text as empty text.
SELECT * REPLACE (
    coalesce(instrument_type, '') AS instrument_type,
    coalesce(asset, '') AS asset,
    coalesce(instrument_direction, '') AS instrument_direction,
    coalesce(state, '') AS state,
    coalesce(close_reason, '') AS close_reason,
    coalesce(trading_platform_name, '') AS trading_platform_name,
    coalesce(trading_platform_group, '') AS trading_platform_group
)
FROM {{clean_trades}}
WHERE position_id IS NOT NULL AND user_id IS NOT NULL
