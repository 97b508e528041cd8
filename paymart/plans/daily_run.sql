-- daily_run: the mart rows of business day 2025-10-08 after staging that day from the sources.
WITH conformed_tx AS (
    SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount,
           date_trunc('second', transaction_dt + INTERVAL 500 MILLISECONDS) AS transaction_dt
    FROM src_transactions
    WHERE transaction_dt >= TIMESTAMP '2025-10-08 00:00:00' AND transaction_dt < TIMESTAMP '2025-10-09 00:00:00'
      AND operation_id IS NOT NULL AND length(operation_id) <= 60
      AND (country IS NULL OR length(country) <= 30)
      AND length(status) <= 30
      AND (transaction_type IS NULL OR length(transaction_type) <= 30)
),
batch_tx AS (SELECT DISTINCT * FROM conformed_tx),
merged_tx AS (
    SELECT * FROM stg_transactions t
    WHERE NOT EXISTS (
        SELECT 1 FROM batch_tx b
        WHERE b.operation_id = t.operation_id AND b.account_number_from = t.account_number_from
          AND b.account_number_to = t.account_number_to AND b.transaction_dt = t.transaction_dt)
    UNION ALL
    SELECT * FROM batch_tx
),
tx_fail AS (
    SELECT 1 AS x FROM merged_tx GROUP BY operation_id, transaction_dt, status HAVING COUNT(*) > 1
    UNION ALL
    SELECT 1 FROM merged_tx WHERE operation_id IS NULL OR transaction_dt IS NULL OR status IS NULL
),
new_tx AS (
    SELECT * FROM merged_tx WHERE NOT EXISTS (SELECT 1 FROM tx_fail)
    UNION ALL
    SELECT * FROM stg_transactions WHERE EXISTS (SELECT 1 FROM tx_fail)
),
conformed_cur AS (
    SELECT date_trunc('second', date_update + INTERVAL 500 MILLISECONDS) AS date_update,
           currency_code, currency_code_with,
           CAST(ROUND(currency_with_div, 3) AS DECIMAL(5, 3)) AS currency_with_div
    FROM src_currencies
    WHERE date_update >= TIMESTAMP '2025-10-08 00:00:00' AND date_update < TIMESTAMP '2025-10-09 00:00:00'
      AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL
      AND (currency_with_div IS NULL OR (ROUND(currency_with_div, 3) < 100 AND ROUND(currency_with_div, 3) >= -99.999))
),
batch_cur AS (SELECT DISTINCT * FROM conformed_cur),
merged_cur AS (
    SELECT * FROM stg_currencies t
    WHERE NOT EXISTS (
        SELECT 1 FROM batch_cur b
        WHERE b.currency_code = t.currency_code AND b.currency_code_with = t.currency_code_with
          AND b.date_update = t.date_update)
    UNION ALL
    SELECT * FROM batch_cur
),
cur_fail AS (
    SELECT 1 AS x FROM merged_cur GROUP BY currency_code, currency_code_with, date_update HAVING COUNT(*) > 1
),
new_cur AS (
    SELECT * FROM merged_cur WHERE NOT EXISTS (SELECT 1 FROM cur_fail)
    UNION ALL
    SELECT * FROM stg_currencies WHERE EXISTS (SELECT 1 FROM cur_fail)
),
chargeback AS (
    SELECT DISTINCT operation_id FROM new_tx WHERE status = 'chargeback'
),
counted AS (
    SELECT t.*, CAST(t.transaction_dt AS DATE) AS business_day
    FROM new_tx t
    WHERE t.status = 'done' AND t.account_number_from > 0 AND t.account_number_to > 0
      AND t.transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming',
                                 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
      AND t.transaction_dt >= TIMESTAMP '2025-10-08 00:00:00' AND t.transaction_dt < TIMESTAMP '2025-10-09 00:00:00'
      AND NOT EXISTS (SELECT 1 FROM chargeback c WHERE c.operation_id = t.operation_id)
),
joined AS (
    SELECT c.business_day, c.currency_code, c.operation_id, c.account_number_from,
           CAST(c.amount AS DECIMAL(20, 0)) * COALESCE(r.currency_with_div, CAST(1 AS DECIMAL(5, 3))) AS usd
    FROM counted c
    LEFT JOIN new_cur r
      ON r.currency_code_with = 420 AND r.currency_code = c.currency_code
     AND CAST(r.date_update AS DATE) = c.business_day
),
agg AS (
    SELECT business_day, currency_code, SUM(usd) AS total,
           COUNT(DISTINCT operation_id) AS n_ops, COUNT(DISTINCT account_number_from) AS n_acc
    FROM joined GROUP BY business_day, currency_code
),
mart AS (
    SELECT CAST(business_day AS TIMESTAMP) AS date_update, currency_code AS currency_from,
           CAST(total AS DECIMAL(18, 2)) AS amount_total, CAST(n_ops AS BIGINT) AS cnt_transactions,
           CAST(n_acc AS BIGINT) AS cnt_accounts_make_transactions,
           CAST(((200 * n_ops + n_acc) // (2 * n_acc)) * 0.01 AS DECIMAL(16, 2)) AS avg_transactions_per_account
    FROM agg
),
bad_days AS (
    SELECT DISTINCT date_update FROM mart WHERE currency_from IS NULL OR amount_total IS NULL
)
SELECT * FROM mart WHERE NOT EXISTS (SELECT 1 FROM bad_days)
