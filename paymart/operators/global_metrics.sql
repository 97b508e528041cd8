-- global_metrics: per business day and currency, the dollar total of counted operations,
-- their distinct count, distinct senders and operations per sender (half up to cents).
WITH chargeback AS (
    SELECT DISTINCT operation_id FROM stg_transactions WHERE status = 'chargeback'
),
counted AS (
    SELECT t.*, CAST(t.transaction_dt AS DATE) AS business_day
    FROM stg_transactions t
    WHERE t.status = 'done'
      AND t.account_number_from > 0
      AND t.account_number_to > 0
      AND t.transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming',
                                 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
      AND t.transaction_dt IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM chargeback c WHERE c.operation_id = t.operation_id)
),
joined AS (
    SELECT c.business_day, c.currency_code, c.operation_id, c.account_number_from,
           CAST(c.amount AS DECIMAL(20, 0)) * COALESCE(r.currency_with_div, CAST(1 AS DECIMAL(5, 3))) AS usd
    FROM counted c
    LEFT JOIN stg_currencies r
      ON r.currency_code_with = 420
     AND r.currency_code = c.currency_code
     AND CAST(r.date_update AS DATE) = c.business_day
),
agg AS (
    SELECT business_day, currency_code, SUM(usd) AS total,
           COUNT(DISTINCT operation_id) AS n_ops,
           COUNT(DISTINCT account_number_from) AS n_acc
    FROM joined
    GROUP BY business_day, currency_code
)
SELECT CAST(business_day AS TIMESTAMP) AS date_update,
       currency_code AS currency_from,
       CAST(total AS DECIMAL(18, 2)) AS amount_total,
       CAST(n_ops AS BIGINT) AS cnt_transactions,
       CAST(n_acc AS BIGINT) AS cnt_accounts_make_transactions,
       CAST(((200 * n_ops + n_acc) // (2 * n_acc)) * 0.01 AS DECIMAL(16, 2)) AS avg_transactions_per_account
FROM agg
