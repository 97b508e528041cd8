-- check_primary_key: primary-key values repeated in the merged staged table.
WITH conformed AS (
    SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount,
           date_trunc('second', transaction_dt + INTERVAL 500 MILLISECONDS) AS transaction_dt
    FROM src_transactions
    WHERE operation_id IS NOT NULL AND length(operation_id) <= 60
      AND transaction_dt IS NOT NULL
      AND (country IS NULL OR length(country) <= 30)
      AND (status IS NULL OR length(status) <= 30)
      AND (transaction_type IS NULL OR length(transaction_type) <= 30)
),
batch AS (
    SELECT DISTINCT * FROM conformed
    WHERE transaction_dt >= TIMESTAMP '2025-09-29 00:00:00' AND transaction_dt < TIMESTAMP '2025-10-13 00:00:00'
),
merged AS (
    SELECT * FROM stg_transactions t
    WHERE NOT EXISTS (
        SELECT 1 FROM batch b
        WHERE b.operation_id = t.operation_id AND b.account_number_from = t.account_number_from
          AND b.account_number_to = t.account_number_to AND b.transaction_dt = t.transaction_dt)
    UNION ALL
    SELECT * FROM batch
)
SELECT operation_id, transaction_dt, status, COUNT(*) AS n
FROM merged GROUP BY ALL HAVING COUNT(*) > 1
