-- day_of_year: staged events per day number within the year.
SELECT CAST(dayofyear(transaction_dt) AS INTEGER) AS day_of_year, COUNT(*) AS events FROM stg_transactions GROUP BY ALL
