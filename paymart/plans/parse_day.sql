-- parse_day: staged day labels parsed back to dates, with event counts.
SELECT strftime(transaction_dt, '%Y-%m-%d') AS day_text, CAST(transaction_dt AS DATE) AS business_day, COUNT(*) AS events
FROM stg_transactions GROUP BY ALL
