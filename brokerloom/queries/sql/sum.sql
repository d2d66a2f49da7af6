-- A sum that is exact at six decimals, null if there is nothing to add.
sum(CAST(%1 AS DECIMAL(38, 6)))
