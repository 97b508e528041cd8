-- csv_export_transactions: source transaction events of 2025-10-08 after a CSV round trip.
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
       transaction_type, amount, transaction_dt
FROM src_transactions
WHERE transaction_dt >= TIMESTAMP '2025-10-08 00:00:00' AND transaction_dt < TIMESTAMP '2025-10-09 00:00:00'
