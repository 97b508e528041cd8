-- account_ledger: money sent and received per account, currency and day, with the running balance.
WITH counted AS (
    SELECT *, CAST(transaction_dt AS DATE) AS business_day FROM stg_transactions t
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
      AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming',
                               'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
      AND NOT EXISTS (SELECT 1 FROM stg_transactions c WHERE c.status = 'chargeback' AND c.operation_id = t.operation_id)
),
sides AS (
    SELECT account_number_from AS account_number, currency_code, business_day,
           COALESCE(ABS(CAST(amount AS HUGEINT)), 0) AS sent, 0 AS received FROM counted
    UNION ALL
    SELECT account_number_to, currency_code, business_day, 0, COALESCE(ABS(CAST(amount AS HUGEINT)), 0) FROM counted
),
daily AS (
    SELECT account_number, currency_code, business_day,
           CAST(SUM(sent) AS DECIMAL(38, 0)) AS sent, CAST(SUM(received) AS DECIMAL(38, 0)) AS received
    FROM sides GROUP BY ALL
)
SELECT a.*, CAST((SELECT SUM(b.received - b.sent) FROM daily b
                  WHERE b.account_number = a.account_number AND b.business_day <= a.business_day
                    AND b.currency_code IS NOT DISTINCT FROM a.currency_code) AS DECIMAL(38, 0)) AS balance
FROM daily a
