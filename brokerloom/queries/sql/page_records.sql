-- Every record of a table of pages, unwrapped. It is null if it yields no object.
SELECT * EXCLUDE (content), CASE WHEN json_type(content) = 'OBJECT' THEN content END AS record
FROM (
    SELECT * EXCLUDE (item), CASE
        WHEN json_type(item, '$.data') = 'VARCHAR' THEN {{literal_as_json: json_extract_string(item, '$.data')}}
        WHEN json_exists(item, '$.data') THEN json_extract(item, '$.data')
        ELSE item END AS content
    FROM (
        SELECT * EXCLUDE (body, page, items), generate_subscripts(items, 1)::INTEGER AS record_no, unnest(items) AS item
        FROM {{page_lists: %1}}
    )
)
