-- conversion_errors: the mart's dollar totals beside totals at the rate in force at each payment.
WITH counted AS (
    SELECT *, CAST(transaction_dt AS DATE) AS business_day FROM stg_transactions t
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
      AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming',
                               'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
      AND NOT EXISTS (SELECT 1 FROM stg_transactions c WHERE c.status = 'chargeback' AND c.operation_id = t.operation_id)
),
usd AS (SELECT * FROM stg_currencies WHERE currency_code_with = 420),
priced AS (
    SELECT c.business_day, c.currency_code, c.amount,
           CASE WHEN c.currency_code = 420 THEN 1.000 ELSE (
               SELECT MAX(u.currency_with_div) FROM usd u
               WHERE u.currency_code = c.currency_code AND u.date_update = (
                   SELECT MAX(v.date_update) FROM usd v
                   WHERE v.currency_code = c.currency_code AND v.currency_with_div IS NOT NULL
                     AND v.date_update <= c.transaction_dt)) END AS rate
    FROM counted c
),
in_force AS (
    SELECT business_day, currency_code, COUNT(*) FILTER (rate IS NULL) AS unpriced_rows,
           SUM(CAST(amount AS DECIMAL(30, 0))) AS amount_sum,
           ROUND(SUM(COALESCE(CAST(amount AS DECIMAL(20, 0)) * CAST(rate AS DECIMAL(5, 3)), 0)), 2) AS in_force_total
    FROM priced GROUP BY ALL
),
day_rates AS (
    SELECT CAST(date_update AS DATE) AS business_day, currency_code, COUNT(*) AS day_rates,
           SUM(COALESCE(currency_with_div, 1)) AS rate_sum
    FROM usd GROUP BY ALL
),
joined AS (
    SELECT f.*, COALESCE(d.day_rates, 0) AS day_rates,
           CAST(ROUND(CAST(f.amount_sum AS DECIMAL(30, 0)) * CAST(COALESCE(d.rate_sum, 1) AS DECIMAL(8, 3)), 2) AS DECIMAL(38, 2)) AS mart_total
    FROM in_force f LEFT JOIN day_rates d ON d.business_day = f.business_day AND d.currency_code = f.currency_code
)
SELECT business_day, currency_code, mart_total, CAST(in_force_total AS DECIMAL(38, 2)) AS in_force_total,
       CAST(COALESCE(mart_total, 0) - in_force_total AS DECIMAL(38, 2)) AS difference, day_rates, unpriced_rows
FROM joined
