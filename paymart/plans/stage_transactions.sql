-- stage_transactions: the staged table after upserting the conformed, de-duplicated source batch
-- of 2025-10-06..2025-10-12; unchanged when the result would repeat a key or lack a required value.
WITH conformed_tx AS (
    SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount,
           date_trunc('second', transaction_dt + INTERVAL 500 MILLISECONDS) AS transaction_dt
    FROM src_transactions
    WHERE transaction_dt >= TIMESTAMP '2025-10-06 00:00:00' AND transaction_dt < TIMESTAMP '2025-10-13 00:00:00'
      AND operation_id IS NOT NULL AND length(operation_id) <= 60
      AND (country IS NULL OR length(country) <= 30)
      AND length(status) <= 30
      AND (transaction_type IS NULL OR length(transaction_type) <= 30)
),
batch_tx AS (SELECT DISTINCT * FROM conformed_tx),
merged_tx AS (
    SELECT * FROM stg_transactions t
    WHERE NOT EXISTS (
        SELECT 1 FROM batch_tx b
        WHERE b.operation_id = t.operation_id AND b.account_number_from = t.account_number_from
          AND b.account_number_to = t.account_number_to AND b.transaction_dt = t.transaction_dt)
    UNION ALL
    SELECT * FROM batch_tx
),
tx_fail AS (
    SELECT 1 AS x FROM merged_tx GROUP BY operation_id, transaction_dt, status HAVING COUNT(*) > 1
    UNION ALL
    SELECT 1 FROM merged_tx WHERE operation_id IS NULL OR transaction_dt IS NULL OR status IS NULL
),
new_tx AS (
    SELECT * FROM merged_tx WHERE NOT EXISTS (SELECT 1 FROM tx_fail)
    UNION ALL
    SELECT * FROM stg_transactions WHERE EXISTS (SELECT 1 FROM tx_fail)
)
SELECT * FROM new_tx
