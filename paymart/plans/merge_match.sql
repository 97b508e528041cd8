-- merge_match: each distinct conformed row, whether the staged table has its merge key and
-- whether none of those staged rows equals it.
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
batch AS (SELECT DISTINCT * FROM conformed)
SELECT b.*,
       EXISTS (SELECT 1 FROM stg_transactions t
               WHERE t.operation_id = b.operation_id AND t.account_number_from = b.account_number_from
                 AND t.account_number_to = b.account_number_to AND t.transaction_dt = b.transaction_dt) AS matched,
       EXISTS (SELECT 1 FROM stg_transactions t
               WHERE t.operation_id = b.operation_id AND t.account_number_from = b.account_number_from
                 AND t.account_number_to = b.account_number_to AND t.transaction_dt = b.transaction_dt)
       AND NOT EXISTS (SELECT 1 FROM stg_transactions t
               WHERE t.operation_id = b.operation_id AND t.account_number_from = b.account_number_from
                 AND t.account_number_to = b.account_number_to AND t.transaction_dt = b.transaction_dt
                 AND t.currency_code IS NOT DISTINCT FROM b.currency_code
                 AND t.country IS NOT DISTINCT FROM b.country
                 AND t.status IS NOT DISTINCT FROM b.status
                 AND t.transaction_type IS NOT DISTINCT FROM b.transaction_type
                 AND t.amount IS NOT DISTINCT FROM b.amount) AS changed
FROM batch b
