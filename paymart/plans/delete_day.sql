-- delete_day: every staged row not on 2025-09-20.
SELECT * FROM stg_transactions WHERE CAST(transaction_dt AS DATE) <> DATE '2025-09-20'
