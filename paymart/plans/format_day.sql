-- format_day: staged events per yyyy-mm-dd day label.
SELECT strftime(transaction_dt, '%Y-%m-%d') AS day_text, COUNT(*) AS events FROM stg_transactions GROUP BY ALL
