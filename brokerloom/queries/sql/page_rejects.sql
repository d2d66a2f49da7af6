-- The skipped pages and records.
SELECT 'affiliate_pages' AS table_name, page_id, 0 AS record_no, 'bad_page' AS reason
FROM {{page_lists: affiliate_pages}} WHERE items IS NULL
UNION ALL
SELECT 'roi_pages', page_id, 0, 'bad_page' FROM {{page_lists: roi_pages}} WHERE items IS NULL
UNION ALL
SELECT 'affiliate_pages', page_id, record_no, 'bad_record' FROM {{page_records: affiliate_pages}} WHERE record IS NULL
UNION ALL
SELECT 'roi_pages', page_id, record_no, reason FROM {{roi_records}} WHERE reason IS NOT NULL
