-- The recent non-depositors who are ahead on the demo account.
SELECT * FROM {{segment_new_users}} WHERE segment = 'Novo - Ganhando na Demo'
