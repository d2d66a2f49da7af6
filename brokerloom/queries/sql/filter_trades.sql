-- The leveraged trades that revshare and CPA customers closed on the report days.
SELECT *
FROM trades
WHERE lower(instrument_type) IN ('forex', 'cfd', 'crypto')
  AND position_created::DATE BETWEEN '2024-08-01' AND '2025-05-26'
  AND position_closed::DATE BETWEEN '2025-03-26' AND '2025-05-26'
  AND user_id IN (SELECT user_id FROM users WHERE lower(aff_model) IN ('revshare', 'cpa'))
