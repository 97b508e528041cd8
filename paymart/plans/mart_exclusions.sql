-- mart_exclusions: staged rows by the first mart rule that leaves them out.
WITH charged AS (SELECT DISTINCT operation_id FROM stg_transactions WHERE status = 'chargeback'),
rated AS (
    SELECT CAST(date_update AS DATE) AS day, currency_code, SUM(COALESCE(currency_with_div, 1)) AS rate
    FROM stg_currencies WHERE currency_code_with = 420 GROUP BY ALL
),
told AS (
    SELECT t.*, CAST(transaction_dt AS DATE) AS business_day,
           CASE WHEN status IS DISTINCT FROM 'done' THEN 'status'
                WHEN NOT COALESCE(account_number_from > 0 AND account_number_to > 0, FALSE) THEN 'account'
                WHEN NOT COALESCE(transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming',
                                                       'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing'), FALSE) THEN 'type'
                WHEN operation_id IN (SELECT operation_id FROM charged) THEN 'chargeback'
                ELSE 'counted' END AS outcome
    FROM stg_transactions t
)
SELECT t.business_day, t.currency_code, t.outcome, COUNT(*) AS rows, COUNT(DISTINCT t.operation_id) AS operations,
       CAST(SUM(CAST(t.amount AS DECIMAL(20, 0)) * COALESCE(r.rate, 1)) AS DECIMAL(38, 2)) AS usd_total
FROM told t LEFT JOIN rated r ON r.day = t.business_day AND r.currency_code = t.currency_code
GROUP BY t.business_day, t.currency_code, t.outcome
