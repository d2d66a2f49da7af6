-- The unquoted fields of a CSV record.
list_transform(
    regexp_extract_all(',' || %1, ',("(?:[^"]|"")*"|[^,]*)'),
    lambda field: CASE WHEN field LIKE ',"%' THEN replace(field[3:-2], '""', '"') ELSE field[2:] END
)
