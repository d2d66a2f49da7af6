-- The last accepted record of every month and affiliate.
SELECT * EXCLUDE (page_id, record_no, reason) FROM {{roi_records}}
WHERE reason IS NULL AND affiliate_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY month, affiliate_id ORDER BY page_id DESC, record_no DESC) = 1
