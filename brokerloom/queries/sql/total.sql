-- A sum that is exact at six decimals, 0 if there is nothing to add.
coalesce({{sum: %1}}, 0)
