-- A time's month at UTC+03:00.
strftime(%1 + INTERVAL 3 HOUR, '%Y-%m')
