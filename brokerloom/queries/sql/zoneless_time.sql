-- A valid date, or date and time, that names no zone, else null.
CASE WHEN regexp_full_match(%1, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)? *')
     THEN TRY_CAST(left(trim(%1, ' '), 26) AS TIMESTAMP) END
