-- partitioned_write: every staged row with its day partition.
SELECT *, CAST(transaction_dt AS DATE) AS day FROM stg_transactions
