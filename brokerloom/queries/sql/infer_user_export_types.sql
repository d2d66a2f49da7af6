-- The type that each customer export's columns suggest.
SELECT
    export_id,
    column_name,
    CASE WHEN count(value) = 0 THEN 'empty'
         WHEN count(value) = count(TRY_CAST(value AS BIGINT)) FILTER (regexp_full_match(value, ' *[+-]?[0-9]+ *'))
             THEN 'integer'
         WHEN count(value) = count({{number: value}}) THEN 'number'
         ELSE 'text' END AS inferred_type,
    count(value) AS value_count,
    count(*) - count(value) AS null_count
FROM (
    SELECT export_id, column_name, {{user_field: column_name}} AS value
    FROM (SELECT export_id, header, fields, unnest(list_distinct(header)) AS column_name FROM {{user_export_lines}})
)
GROUP BY export_id, column_name
