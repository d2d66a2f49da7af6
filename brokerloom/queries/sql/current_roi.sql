-- The last record of each standard month and affiliate.
SELECT * FROM {{roi_in_range}}
WHERE affiliate_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY month, affiliate_id ORDER BY page_id DESC, record_no DESC) = 1
