-- A field of a split customer line, by an expression for its name.
CASE WHEN fields[list_position(header, %1)] NOT IN (
    '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
) THEN fields[list_position(header, %1)] END
