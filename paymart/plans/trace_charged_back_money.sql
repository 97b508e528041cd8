-- trace_charged_back_money: accounts that charged-back money reached within 72 hours of each receipt.
WITH RECURSIVE transfers AS (
    SELECT DISTINCT operation_id, account_number_from, account_number_to, transaction_dt,
           operation_id IN (SELECT operation_id FROM stg_transactions
                            WHERE status = 'chargeback' AND operation_id IS NOT NULL) AS charged
    FROM stg_transactions
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
      AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming',
                               'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
),
traced AS (
    SELECT operation_id, account_number_from, account_number_to, transaction_dt, 0 AS hops FROM transfers WHERE charged
    UNION
    SELECT t.operation_id, t.account_number_from, t.account_number_to, t.transaction_dt, r.hops + 1
    FROM traced r JOIN transfers t
      ON t.account_number_from = r.account_number_to AND NOT COALESCE(t.charged, FALSE)
     AND t.transaction_dt > r.transaction_dt AND t.transaction_dt <= r.transaction_dt + INTERVAL 72 HOURS
)
SELECT account_number_to AS account_number, MIN(hops) AS hops, MIN(transaction_dt) AS first_received_at,
       COUNT(DISTINCT operation_id) AS operations
FROM traced GROUP BY ALL
