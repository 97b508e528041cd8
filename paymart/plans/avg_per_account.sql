-- avg_per_account: per mart group, operations per sending account, half up to cents.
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
           COALESCE(r.currency_with_div, CAST(1 AS DECIMAL(5, 3))) AS usd_currency_div
    FROM counted c
    LEFT JOIN stg_currencies r
      ON r.currency_code_with = 420 AND r.currency_code = c.currency_code
     AND CAST(r.date_update AS DATE) = c.business_day
),
g AS (SELECT business_day, currency_code, COUNT(DISTINCT operation_id) AS n, COUNT(DISTINCT account_number_from) AS m FROM usd GROUP BY ALL)
SELECT business_day, currency_code, CAST(((200 * n + m) // (2 * m)) * 0.01 AS DECIMAL(16, 2)) AS avg_transactions_per_account FROM g
