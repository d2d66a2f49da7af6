-- Trading totals per asset, per instrument type and overall.
SELECT
    CASE grouping(instrument_type, asset) WHEN 0 THEN 'asset' WHEN 1 THEN 'instrument' ELSE 'total' END AS level,
    instrument_type, asset, count(*) AS trade_count, count(DISTINCT user_id) AS traders,
    {{sum: total_investment}}::DOUBLE AS invested, {{sum: total_volume}}::DOUBLE AS volume,
    (-{{sum: gross_pnl}})::DOUBLE AS pnl, count(*) FILTER (gross_pnl > 0) / nullif(count(gross_pnl), 0) AS win_rate
FROM trades
GROUP BY ROLLUP (instrument_type, asset)
