-- conform_currencies: source rates with time rounded to seconds and rate to three decimals.
WITH conformed AS (
    SELECT date_trunc('second', date_update + INTERVAL 500 MILLISECONDS) AS date_update,
           currency_code, currency_code_with,
           CAST(ROUND(currency_with_div, 3) AS DECIMAL(5, 3)) AS currency_with_div
    FROM src_currencies
    WHERE date_update IS NOT NULL AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL
      AND (currency_with_div IS NULL OR (ROUND(currency_with_div, 3) < 100 AND ROUND(currency_with_div, 3) >= -99.999))
)
SELECT * FROM conformed
