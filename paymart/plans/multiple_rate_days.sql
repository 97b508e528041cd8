-- multiple_rate_days: currency-days with more than one dollar rate.
SELECT CAST(date_update AS DATE) AS business_day, currency_code, COUNT(*) AS rates,
       MIN(currency_with_div) AS min_rate, MAX(currency_with_div) AS max_rate
FROM stg_currencies WHERE currency_code_with = 420
GROUP BY ALL HAVING COUNT(*) > 1
