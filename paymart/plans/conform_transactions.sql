-- conform_transactions: source rows the staged table can hold, time rounded half up to seconds.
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
)
SELECT * FROM conformed
