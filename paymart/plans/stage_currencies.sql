-- stage_currencies: the staged rates after upserting the conformed, de-duplicated source rates
-- of 2025-10-06..2025-10-12; unchanged when a key would hold two rates.
WITH conformed_cur AS (
    SELECT date_trunc('second', date_update + INTERVAL 500 MILLISECONDS) AS date_update,
           currency_code, currency_code_with,
           CAST(ROUND(currency_with_div, 3) AS DECIMAL(5, 3)) AS currency_with_div
    FROM src_currencies
    WHERE date_update >= TIMESTAMP '2025-10-06 00:00:00' AND date_update < TIMESTAMP '2025-10-13 00:00:00'
      AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL
      AND (currency_with_div IS NULL OR (ROUND(currency_with_div, 3) < 100 AND ROUND(currency_with_div, 3) >= -99.999))
),
batch_cur AS (SELECT DISTINCT * FROM conformed_cur),
merged_cur AS (
    SELECT * FROM stg_currencies t
    WHERE NOT EXISTS (
        SELECT 1 FROM batch_cur b
        WHERE b.currency_code = t.currency_code AND b.currency_code_with = t.currency_code_with
          AND b.date_update = t.date_update)
    UNION ALL
    SELECT * FROM batch_cur
),
cur_fail AS (
    SELECT 1 AS x FROM merged_cur GROUP BY currency_code, currency_code_with, date_update HAVING COUNT(*) > 1
),
new_cur AS (
    SELECT * FROM merged_cur WHERE NOT EXISTS (SELECT 1 FROM cur_fail)
    UNION ALL
    SELECT * FROM stg_currencies WHERE EXISTS (SELECT 1 FROM cur_fail)
)
SELECT * FROM new_cur
