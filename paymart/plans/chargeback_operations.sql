-- chargeback_operations: operations with a 'chargeback' row on any date.
SELECT operation_id, MIN(transaction_dt) AS first_chargeback_dt, COUNT(*) AS chargeback_rows
FROM stg_transactions WHERE status = 'chargeback' GROUP BY operation_id
