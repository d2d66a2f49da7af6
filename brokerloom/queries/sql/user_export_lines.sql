-- The non-empty lines of the customer exports that are not malformed.
SELECT *
FROM {{split_lines}}
WHERE report = 'users' AND chunk_start BETWEEN '2024-08-01' AND '2025-05-31' AND line_text <> ''
QUALIFY bool_and(len(fields) <= len(header)) OVER (PARTITION BY export_id)
