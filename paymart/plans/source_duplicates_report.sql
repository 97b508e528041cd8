-- source_duplicates_report: per source day, rows, distinct rows, surplus and most copies.
WITH g AS (
    SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, transaction_dt, COUNT(*) AS copies
    FROM src_transactions WHERE transaction_dt IS NOT NULL GROUP BY ALL
)
SELECT CAST(transaction_dt AS DATE) AS business_day, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS surplus, MAX(copies) AS max_copies
FROM g GROUP BY ALL
