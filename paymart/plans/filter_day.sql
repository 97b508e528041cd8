-- filter_day: staged rows of 2025-09-20.
SELECT * FROM stg_transactions
WHERE transaction_dt >= TIMESTAMP '2025-09-20 00:00:00' AND transaction_dt < TIMESTAMP '2025-09-21 00:00:00'
