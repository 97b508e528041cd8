-- implied_dollar_rates: each day's dollar rates beside the median over two-step paths.
WITH pair AS (
    SELECT CAST(date_update AS DATE) AS day, currency_code AS a, currency_code_with AS b,
           arg_max(currency_with_div, (date_update, currency_with_div)) AS rate
    FROM src_currencies WHERE currency_with_div > 0 GROUP BY ALL
),
implied AS (
    SELECT x.day, x.a, COUNT(*) AS paths, median(CAST(x.rate AS DOUBLE) * CAST(y.rate AS DOUBLE)) AS rate
    FROM pair x JOIN pair y ON y.day = x.day AND y.a = x.b AND y.b = 420
    WHERE x.a <> 420 AND x.b <> 420 AND x.a <> x.b
    GROUP BY x.day, x.a
)
SELECT i.day AS business_day, i.a AS currency_code, d.rate AS direct_rate, i.paths, i.rate AS implied_rate,
       CAST(d.rate AS DOUBLE) / i.rate AS ratio
FROM implied i LEFT JOIN pair d ON d.day = i.day AND d.a = i.a AND d.b = 420
