-- test_account_activity: per day and kind, rows from or to test and system accounts.
WITH k AS (
    SELECT CAST(transaction_dt AS DATE) AS business_day, 'sender_system' AS kind, operation_id, amount FROM stg_transactions WHERE account_number_from = -1
    UNION ALL SELECT CAST(transaction_dt AS DATE), 'sender_nonpositive', operation_id, amount FROM stg_transactions WHERE account_number_from <= 0 AND account_number_from <> -1
    UNION ALL SELECT CAST(transaction_dt AS DATE), 'sender_null', operation_id, amount FROM stg_transactions WHERE account_number_from IS NULL
    UNION ALL SELECT CAST(transaction_dt AS DATE), 'receiver_nonpositive', operation_id, amount FROM stg_transactions WHERE account_number_to <= 0
    UNION ALL SELECT CAST(transaction_dt AS DATE), 'receiver_null', operation_id, amount FROM stg_transactions WHERE account_number_to IS NULL
)
SELECT business_day, kind, COUNT(*) AS rows, COUNT(DISTINCT operation_id) AS operations, CAST(SUM(amount) AS BIGINT) AS raw_amount
FROM k GROUP BY ALL
