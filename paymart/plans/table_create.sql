-- table_create: the staged transactions after creating the typed table and filling it.
SELECT * FROM stg_transactions
