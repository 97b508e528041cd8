-- mart_restatement_diff: mart rows that change when the whole source is merged into the staged rows.
WITH batch AS (
    SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, date_trunc('second', transaction_dt + INTERVAL 500 MILLISECONDS) AS transaction_dt
    FROM src_transactions
    WHERE transaction_dt IS NOT NULL AND length(operation_id) <= 60
      AND (country IS NULL OR length(country) <= 30) AND (status IS NULL OR length(status) <= 30)
      AND (transaction_type IS NULL OR length(transaction_type) <= 30)
),
merged AS (
    SELECT * FROM stg_transactions t
    WHERE NOT EXISTS (
        SELECT 1 FROM batch b
        WHERE b.operation_id = t.operation_id AND b.account_number_from = t.account_number_from
          AND b.account_number_to = t.account_number_to AND b.transaction_dt = t.transaction_dt)
    UNION ALL SELECT * FROM batch
),
old_rows AS (
    SELECT *, CAST(transaction_dt AS DATE) AS business_day FROM stg_transactions t
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
      AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming',
                               'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
      AND NOT EXISTS (SELECT 1 FROM stg_transactions c WHERE c.status = 'chargeback' AND c.operation_id = t.operation_id)
),
new_rows AS (
    SELECT *, CAST(transaction_dt AS DATE) AS business_day FROM merged t
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
      AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming',
                               'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
      AND NOT EXISTS (SELECT 1 FROM merged c WHERE c.status = 'chargeback' AND c.operation_id = t.operation_id)
),
old_mart AS (
    SELECT c.business_day, c.currency_code,
           CAST(SUM(CAST(c.amount AS DECIMAL(20, 0)) * COALESCE(r.currency_with_div, CAST(1 AS DECIMAL(5, 3)))) AS DECIMAL(18, 2)) AS amount_total,
           COUNT(DISTINCT c.operation_id) AS n_ops, COUNT(DISTINCT c.account_number_from) AS n_acc
    FROM old_rows c LEFT JOIN stg_currencies r
      ON r.currency_code_with = 420 AND r.currency_code = c.currency_code AND CAST(r.date_update AS DATE) = c.business_day
    GROUP BY c.business_day, c.currency_code
),
new_mart AS (
    SELECT c.business_day, c.currency_code,
           CAST(SUM(CAST(c.amount AS DECIMAL(20, 0)) * COALESCE(r.currency_with_div, CAST(1 AS DECIMAL(5, 3)))) AS DECIMAL(18, 2)) AS amount_total,
           COUNT(DISTINCT c.operation_id) AS n_ops, COUNT(DISTINCT c.account_number_from) AS n_acc
    FROM new_rows c LEFT JOIN stg_currencies r
      ON r.currency_code_with = 420 AND r.currency_code = c.currency_code AND CAST(r.date_update AS DATE) = c.business_day
    GROUP BY c.business_day, c.currency_code
),
old_ops AS (SELECT DISTINCT business_day, currency_code, operation_id FROM old_rows),
new_ops AS (SELECT DISTINCT business_day, currency_code, operation_id FROM new_rows),
gone AS (SELECT * FROM old_ops EXCEPT SELECT * FROM new_ops),
added AS (SELECT * FROM new_ops EXCEPT SELECT * FROM old_ops),
charged AS (SELECT DISTINCT operation_id FROM merged WHERE status = 'chargeback'),
moves AS (
    SELECT business_day, currency_code, COUNT(*) AS added, 0 AS charged_back, 0 AS dropped FROM added GROUP BY ALL
    UNION ALL
    SELECT business_day, currency_code, 0, COUNT(*) FILTER (operation_id IN (SELECT operation_id FROM charged)),
           COUNT(*) FILTER (operation_id NOT IN (SELECT operation_id FROM charged))
    FROM gone GROUP BY ALL
    UNION ALL
    SELECT business_day, currency_code, 0, 0, 0 FROM (SELECT * FROM old_mart UNION ALL SELECT * FROM new_mart)
),
keys AS (
    SELECT business_day, currency_code, SUM(added) AS added, SUM(charged_back) AS charged_back, SUM(dropped) AS dropped
    FROM moves GROUP BY ALL
)
SELECT CAST(k.business_day AS TIMESTAMP) AS date_update, k.currency_code AS currency_from,
       o.amount_total AS old_amount_total, n.amount_total AS new_amount_total,
       o.n_ops AS old_cnt_transactions, n.n_ops AS new_cnt_transactions,
       o.n_acc AS old_cnt_accounts, n.n_acc AS new_cnt_accounts,
       CAST(k.added AS BIGINT) AS added_operations, CAST(k.charged_back AS BIGINT) AS charged_back_operations,
       CAST(k.dropped AS BIGINT) AS dropped_operations
FROM keys k
LEFT JOIN old_mart o ON o.business_day = k.business_day AND o.currency_code IS NOT DISTINCT FROM k.currency_code
LEFT JOIN new_mart n ON n.business_day = k.business_day AND n.currency_code IS NOT DISTINCT FROM k.currency_code
WHERE k.business_day IN (SELECT business_day FROM old_mart)
  AND (o.amount_total IS DISTINCT FROM n.amount_total OR o.n_ops IS DISTINCT FROM n.n_ops OR o.n_acc IS DISTINCT FROM n.n_acc)
