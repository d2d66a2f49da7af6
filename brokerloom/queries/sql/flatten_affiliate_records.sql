-- Every leaf of every directory record.
WITH RECURSIVE nodes(page_id, record_no, path, node) AS (
    SELECT page_id, record_no, NULL::VARCHAR, record FROM {{page_records: affiliate_pages}} WHERE record IS NOT NULL
    UNION ALL
    SELECT page_id, record_no, concat_ws('.', path, name), member
    FROM (SELECT *, unnest(json_keys(node)) AS name, unnest(json_extract(node, '$.*')) AS member FROM nodes)
)
SELECT
    page_id, record_no, path,
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'missing'
        ELSE 'number' END AS kind,
    CASE WHEN kind IN ('text', 'boolean') THEN json_extract_string(node, '$') END AS text_value,
    CASE kind WHEN 'number' THEN TRY_CAST(node AS DOUBLE) WHEN 'list' THEN json_array_length(node) END AS number_value
FROM nodes
WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
