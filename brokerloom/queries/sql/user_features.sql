-- Each customer's lifetime figures.
SELECT * FROM {{features_as_of: TIMESTAMP '2025-05-31'}}
