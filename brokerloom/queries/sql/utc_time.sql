-- A time converted to UTC.
{{clock_time: %1}} - to_minutes(coalesce(
    TRY_CAST(regexp_extract(%1, '([+-])\d\d:\d\d *$', 1) || '1' AS INTEGER)
    * (60 * TRY_CAST(regexp_extract(%1, '[+-](\d\d):\d\d *$', 1) AS INTEGER)
       + TRY_CAST(regexp_extract(%1, '[+-]\d\d:(\d\d) *$', 1) AS INTEGER)),
    0))
