-- filter_usd_rates: staged rates quoted against the dollar, with their day.
SELECT CAST(date_update AS DATE) AS business_day, currency_code, date_update, currency_with_div
FROM stg_currencies WHERE currency_code_with = 420 AND date_update IS NOT NULL
