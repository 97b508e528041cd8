-- rate_out_of_range: per pair, source rates that are NULL or 100 or more after rounding.
SELECT currency_code, currency_code_with,
       COUNT(*) FILTER (WHERE currency_with_div IS NULL) AS null_rates,
       COUNT(*) FILTER (WHERE ROUND(currency_with_div, 3) >= 100) AS too_large,
       MAX(currency_with_div) FILTER (WHERE ROUND(currency_with_div, 3) >= 100) AS max_rate
FROM src_currencies GROUP BY ALL
HAVING COUNT(*) FILTER (WHERE currency_with_div IS NULL OR ROUND(currency_with_div, 3) >= 100) > 0
