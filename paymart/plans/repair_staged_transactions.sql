-- repair_staged_transactions: staged rows per day up to 2025-10-05 before and after taking over the source's.
WITH source AS (
    SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, date_trunc('second', transaction_dt + INTERVAL 500 MILLISECONDS) AS transaction_dt
    FROM src_transactions
    WHERE length(operation_id) <= 60 AND length(status) <= 30 AND COALESCE(length(country), 0) <= 30
      AND COALESCE(length(transaction_type), 0) <= 30
      AND transaction_dt + INTERVAL 500 MILLISECONDS < TIMESTAMP '2025-10-06 00:00:00'
),
staged AS (SELECT * FROM stg_transactions WHERE transaction_dt < TIMESTAMP '2025-10-06 00:00:00'),
failed AS (
    SELECT DISTINCT CAST(transaction_dt AS DATE) AS business_day FROM source
    GROUP BY operation_id, transaction_dt, status HAVING COUNT(*) > 1
),
added AS (SELECT CAST(transaction_dt AS DATE) AS business_day FROM (SELECT * FROM source EXCEPT ALL SELECT * FROM staged)),
removed AS (SELECT CAST(transaction_dt AS DATE) AS business_day FROM (SELECT * FROM staged EXCEPT ALL SELECT * FROM source)),
days AS (
    SELECT CAST(transaction_dt AS DATE) AS business_day FROM source
    UNION
    SELECT CAST(transaction_dt AS DATE) FROM staged
),
figures AS (
    SELECT business_day, business_day IN (SELECT business_day FROM failed) AS is_failed,
           (SELECT COUNT(*) FROM staged s WHERE CAST(s.transaction_dt AS DATE) = d.business_day) AS rows_before,
           (SELECT COUNT(*) FROM added a WHERE a.business_day = d.business_day) AS added,
           (SELECT COUNT(*) FROM removed r WHERE r.business_day = d.business_day) AS removed
    FROM days d
)
SELECT business_day, rows_before, CASE WHEN is_failed THEN 0 ELSE added END AS added,
       CASE WHEN is_failed THEN 0 ELSE removed END AS removed,
       CASE WHEN is_failed THEN rows_before ELSE rows_before + added - removed END AS rows_after,
       CASE WHEN is_failed THEN 'failed' WHEN added + removed = 0 THEN 'equal' ELSE 'repaired' END AS outcome
FROM figures
