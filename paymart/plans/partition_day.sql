-- partition_day: source rows per landing partition day (1900-01-01 without a time).
SELECT COALESCE(CAST(transaction_dt AS DATE), DATE '1900-01-01') AS partition_day, COUNT(*) AS rows
FROM src_transactions GROUP BY ALL
