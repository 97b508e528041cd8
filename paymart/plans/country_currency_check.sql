-- country_currency_check: currencies other than a country's usual one.
WITH named AS (
    SELECT lower(trim(country)) AS country, currency_code, operation_id
    FROM stg_transactions WHERE currency_code IS NOT NULL AND trim(country) <> ''
),
counts AS (SELECT country, currency_code, COUNT(DISTINCT operation_id) AS operations FROM named GROUP BY ALL),
usual AS (SELECT country, arg_max(currency_code, (operations, -currency_code)) AS usual_currency FROM counts GROUP BY country),
total AS (SELECT country, COUNT(DISTINCT operation_id) AS n FROM named GROUP BY country)
SELECT country, currency_code, usual_currency, operations, operations / CAST(n AS DOUBLE) AS share
FROM counts JOIN usual USING (country) JOIN total USING (country)
WHERE currency_code <> usual_currency
