-- check_not_null: NULL counts of the required columns over the rounded source rows.
SELECT 'operation_id' AS column_name, COUNT(*) FILTER (WHERE operation_id IS NULL) AS nulls FROM src_transactions
UNION ALL
SELECT 'transaction_dt', COUNT(*) FILTER (WHERE transaction_dt IS NULL) FROM src_transactions
UNION ALL
SELECT 'status', COUNT(*) FILTER (WHERE status IS NULL) FROM src_transactions
