-- A group's exact total, rounded to two places with halves to even.
CASE WHEN abs({{total: %1}}) % 0.02 = 0.005 THEN trunc({{total: %1}}, 2) ELSE round({{total: %1}}, 2) END
