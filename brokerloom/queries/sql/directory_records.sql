-- The typed directory records with their places.
SELECT
    page_id,
    record_no,
    json_extract_string(record, '$.aff_segment') AS aff_segment,
    json_extract_string(record, '$.country_code') AS country_code,
    json_extract_string(record, '$.created_at') AS created_at,
    json_extract_string(record, '$.email') AS email,
    json_extract_string(record, '$.first_name') AS first_name,
    {{whole_number: json_extract_string(record, '$.id')}} AS id,
    json_extract_string(record, '$.last_name') AS last_name,
    json_extract_string(record, '$.legal_type') AS legal_type,
    {{whole_number: json_extract_string(record, '$.manager_id')}} AS manager_id,
    json_extract_string(record, '$.phone') AS phone,
    json_extract_string(record, '$.preferable_locale') AS preferable_locale,
    json_extract_string(record, '$.program') AS program,
    {{whole_number: json_extract_string(record, '$.site_id')}} AS site_id,
    json_extract_string(record, '$.supported_language') AS supported_language,
    json_extract_string(record, '$.ui_language') AS ui_language,
    json_extract_string(record, '$.user_type') AS user_type
FROM {{page_records: affiliate_pages}}
WHERE record IS NOT NULL
