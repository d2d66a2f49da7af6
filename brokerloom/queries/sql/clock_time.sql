-- A time as written, with any zone dropped.
{{zoneless_time: regexp_replace(%1, '(:\d\d:[\d.]+)(Z|[+-]\d\d:\d\d) *$', '\1')}}
