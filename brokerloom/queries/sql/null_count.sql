-- The number of null columns in a row.
len([value FOR value IN json_extract_string(to_json(%1), '$.*') IF value IS NULL])::INT
