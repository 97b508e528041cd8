-- new_accounts_daily: active senders per day and currency, and those counted for the first time.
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
triples AS (
    SELECT DISTINCT business_day, currency_code, account_number_from FROM counted WHERE currency_code IS NOT NULL
),
firsts AS (
    SELECT account_number_from, currency_code, MIN(business_day) AS first_day FROM triples GROUP BY ALL
)
SELECT t.business_day, t.currency_code, COUNT(*) AS active_accounts,
       COUNT(*) FILTER (WHERE f.first_day = t.business_day) AS new_accounts
FROM triples t JOIN firsts f USING (account_number_from, currency_code)
GROUP BY ALL
