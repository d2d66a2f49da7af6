-- The export files with their normalized column names, null if the header is null or blank.
SELECT *, CASE WHEN regexp_matches(plain, '\S') THEN list_transform(
    {{csv_fields: plain}}, lambda name: replace(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), ' ', '_')
) END AS header
FROM (SELECT *, replace(header_text, chr(65279), '') AS plain FROM export_files)
