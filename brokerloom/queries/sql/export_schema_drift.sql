-- How the columns of each report vary between its files.
WITH headers AS (SELECT * FROM {{export_headers}} WHERE header IS NOT NULL),
filled AS (
    SELECT report, column_name, count(*) AS filled_values
    FROM (SELECT report, header, fields, unnest(list_distinct(header)) AS column_name FROM {{split_lines}})
    WHERE len(fields) <= len(header)
      AND fields[list_position(header, column_name)] NOT IN ('', 'NULL', 'null', 'None')
    GROUP BY ALL
),
named AS (
    SELECT
        report, column_name, count(*) AS files_with, min(chunk_start) AS first_chunk,
        max(chunk_start) AS last_chunk, count(DISTINCT list_position(header, column_name)) AS places
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM headers)
    GROUP BY ALL
)
SELECT
    report, column_name, files_with,
    (SELECT count(*) FROM headers h WHERE h.report = named.report) - files_with AS files_without,
    first_chunk, last_chunk, places, coalesce(filled_values, 0) AS filled_values
FROM named LEFT JOIN filled USING (report, column_name)
