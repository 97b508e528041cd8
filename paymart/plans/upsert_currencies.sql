-- upsert_currencies: staged rates not matched by the whole conformed rate batch, plus the batch.
WITH conformed AS (
    SELECT date_trunc('second', date_update + INTERVAL 500 MILLISECONDS) AS date_update,
           currency_code, currency_code_with,
           CAST(ROUND(currency_with_div, 3) AS DECIMAL(5, 3)) AS currency_with_div
    FROM src_currencies
    WHERE date_update IS NOT NULL AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL
      AND (currency_with_div IS NULL OR (ROUND(currency_with_div, 3) < 100 AND ROUND(currency_with_div, 3) >= -99.999))
),
batch AS (SELECT DISTINCT * FROM conformed)
SELECT * FROM stg_currencies t
WHERE NOT EXISTS (
    SELECT 1 FROM batch b
    WHERE b.currency_code = t.currency_code AND b.currency_code_with = t.currency_code_with
      AND b.date_update = t.date_update)
UNION ALL
SELECT * FROM batch
