-- Each page with the list of its records, null if the page is unusable.
SELECT *, CASE
    WHEN json_type(page) = 'ARRAY' THEN json_extract(page, '$[*]')
    WHEN json_type(page, '$.data') = 'ARRAY' THEN json_extract(page, '$.data[*]')
    WHEN json_type(page) = 'OBJECT' AND NOT json_exists(page, '$.data') THEN [page]
END AS items
FROM (SELECT *, TRY_CAST(body AS JSON) AS page FROM %1)
