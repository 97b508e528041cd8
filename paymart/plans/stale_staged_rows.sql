-- stale_staged_rows: staged rows whose key the source has, but in no equal row.
WITH rounded AS (
    SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount,
           date_trunc('second', transaction_dt + INTERVAL 500 MILLISECONDS) AS transaction_dt
    FROM src_transactions WHERE transaction_dt IS NOT NULL
)
SELECT t.operation_id, t.account_number_from, t.account_number_to, t.transaction_dt, t.status, t.amount,
       (SELECT COUNT(*) FROM rounded s WHERE s.operation_id = t.operation_id AND s.account_number_from = t.account_number_from
          AND s.account_number_to = t.account_number_to AND s.transaction_dt = t.transaction_dt) AS source_versions
FROM stg_transactions t
WHERE EXISTS (SELECT 1 FROM rounded s WHERE s.operation_id = t.operation_id AND s.account_number_from = t.account_number_from
                AND s.account_number_to = t.account_number_to AND s.transaction_dt = t.transaction_dt)
  AND NOT EXISTS (SELECT 1 FROM rounded s WHERE s.operation_id = t.operation_id AND s.account_number_from = t.account_number_from
                AND s.account_number_to = t.account_number_to AND s.transaction_dt = t.transaction_dt
                AND s.currency_code IS NOT DISTINCT FROM t.currency_code AND s.country IS NOT DISTINCT FROM t.country
                AND s.status IS NOT DISTINCT FROM t.status AND s.transaction_type IS NOT DISTINCT FROM t.transaction_type
                AND s.amount IS NOT DISTINCT FROM t.amount)
