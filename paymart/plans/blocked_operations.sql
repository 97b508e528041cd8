-- blocked_operations: operations blocked and never done, hours blocked as of 2025-10-06.
WITH b AS (
    SELECT operation_id, transaction_dt, currency_code, amount,
           ROW_NUMBER() OVER (PARTITION BY operation_id ORDER BY transaction_dt, amount, currency_code) AS rn
    FROM stg_transactions WHERE status = 'blocked'
)
SELECT operation_id, transaction_dt AS blocked_at, currency_code, amount,
       CAST(floor((epoch(TIMESTAMP '2025-10-06 00:00:00') - epoch(transaction_dt)) / 3600) AS BIGINT) AS hours_blocked
FROM b
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stg_transactions d WHERE d.operation_id = b.operation_id AND d.status = 'done')
