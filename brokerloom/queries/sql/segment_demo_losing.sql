-- The recent non-depositors who are behind on the demo account.
SELECT * FROM {{segment_new_users}} WHERE segment = 'Novo - Perdendo na Demo'
