-- table_scan: the staged transactions.
SELECT * FROM stg_transactions
