-- A Python literal rewritten token by token as JSON, null if that gives no valid JSON.
TRY_CAST(array_to_string(list_transform(
    regexp_extract_all(%1, $$(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[A-Za-z]+|.$$),
    lambda token: CASE
        WHEN token LIKE $$'%'$$
            THEN '"' || replace(replace(replace(token[2:-2], $$\'$$, $$'$$), '"', '\"'), '\x', '\u00') || '"'
        WHEN token LIKE '"%"' THEN replace(token, '\x', '\u00')
        WHEN token = 'None' THEN 'null'
        WHEN token IN ('True', 'False') THEN lower(token)
        WHEN token IN ('null', 'true', 'false') THEN '?'
        ELSE token END
), '') AS JSON)
