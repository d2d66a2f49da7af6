-- The first ten rows of the affiliate-by-month table.
SELECT * EXCLUDE (page_id, record_no) FROM {{roi_in_range}}
ORDER BY month, affiliate_id DESC NULLS LAST, page_id, record_no
LIMIT 10
