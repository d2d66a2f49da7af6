-- The affiliate-by-month table.
SELECT * EXCLUDE (page_id, record_no) FROM {{roi_in_range}}
