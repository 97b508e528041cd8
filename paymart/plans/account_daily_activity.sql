-- account_daily_activity: per sender and day, counted operations, currencies and dollar value.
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
usd AS (
    SELECT c.*, CAST(c.amount AS DECIMAL(20, 0)) * COALESCE(r.currency_with_div, CAST(1 AS DECIMAL(5, 3))) AS usd_amount,
           r.currency_with_div AS rate, r.currency_code IS NOT NULL AS found
    FROM counted c
    LEFT JOIN stg_currencies r
      ON r.currency_code_with = 420 AND r.currency_code = c.currency_code
     AND CAST(r.date_update AS DATE) = c.business_day
)
SELECT account_number_from, business_day, COUNT(DISTINCT operation_id) AS operations,
       COUNT(DISTINCT currency_code) AS currencies, CAST(SUM(usd_amount) AS DECIMAL(18, 2)) AS usd_total
FROM usd GROUP BY account_number_from, business_day
