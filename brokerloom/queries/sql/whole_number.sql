-- A whole 64-bit number in text, else null.
CASE WHEN {{number: %1}} IS NOT NULL AND TRY_CAST(%1 AS DECIMAL(38, 18)) % 1 = 0
     THEN TRY_CAST(TRY_CAST(%1 AS DECIMAL(38, 18)) AS BIGINT) END
