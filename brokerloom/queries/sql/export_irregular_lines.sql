-- The lines that do not fit their header.
SELECT
    line_id,
    export_id,
    CASE WHEN header IS NULL THEN 'no_header'
         WHEN len(fields) > len(header) THEN 'too_long'
         WHEN array_to_string(fields, '') = '' THEN 'blank'
         WHEN len(fields) < len(header) THEN 'too_short' END AS problem,
    CAST(len(fields) AS INTEGER) AS line_fields,
    CAST(len(header) AS INTEGER) AS header_fields,
    line_text
FROM {{split_lines}}
WHERE problem IS NOT NULL
