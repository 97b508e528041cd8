-- days_to_restate: days with rows of the 2025-10-06..2025-10-12 batch, and earlier days of
-- operations the batch charges back.
WITH batch AS (
    SELECT operation_id, status, date_trunc('second', transaction_dt + INTERVAL 500 MILLISECONDS) AS transaction_dt
    FROM src_transactions
    WHERE transaction_dt >= TIMESTAMP '2025-10-06 00:00:00' AND transaction_dt < TIMESTAMP '2025-10-13 00:00:00'
),
batch_days AS (SELECT DISTINCT CAST(transaction_dt AS DATE) AS business_day FROM batch),
cb_days AS (
    SELECT DISTINCT CAST(t.transaction_dt AS DATE) AS business_day FROM stg_transactions t
    WHERE t.operation_id IN (SELECT operation_id FROM batch WHERE status = 'chargeback')
)
SELECT business_day, 'batch' AS reason FROM batch_days
UNION ALL
SELECT business_day, 'chargeback' FROM cb_days WHERE business_day NOT IN (SELECT business_day FROM batch_days)
