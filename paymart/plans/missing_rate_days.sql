-- missing_rate_days: currency-days with counted rows and no dollar rate that day.
WITH chargeback AS (
    SELECT DISTINCT operation_id FROM stg_transactions WHERE status = 'chargeback'
),
counted AS (
    SELECT t.*, CAST(t.transaction_dt AS DATE) AS business_day
    FROM stg_transactions t
    WHERE t.status = 'done' AND t.account_number_from > 0 AND t.account_number_to > 0
      AND t.transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming',
                                 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
      AND t.transaction_dt IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM chargeback c WHERE c.operation_id = t.operation_id)
),
rate_days AS (
    SELECT DISTINCT CAST(date_update AS DATE) AS d, currency_code FROM stg_currencies WHERE currency_code_with = 420
),
per AS (
    SELECT business_day, currency_code, COUNT(*) AS counted_rows, SUM(amount) AS raw_amount
    FROM counted WHERE currency_code IS NOT NULL GROUP BY ALL
)
SELECT p.business_day, p.currency_code, p.counted_rows, CAST(p.raw_amount AS BIGINT) AS raw_amount,
       (SELECT MAX(r.d) FROM rate_days r WHERE r.currency_code = p.currency_code AND r.d < p.business_day) AS prior_rate_day
FROM per p
WHERE NOT EXISTS (SELECT 1 FROM rate_days r WHERE r.currency_code = p.currency_code AND r.d = p.business_day)
