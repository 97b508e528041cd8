-- backfill: the mart rows of 2025-09-29..2025-10-12 after staging each day of the range as a
-- run of its own. A run that would repeat a primary key is left out, and so are days whose
-- rows break the mart's not-null rules.
WITH RECURSIVE days AS (
    SELECT CAST(g.day AS DATE) AS day FROM generate_series(TIMESTAMP '2025-09-29', TIMESTAMP '2025-10-12', INTERVAL 1 DAY) g(day)
),
tx_runs AS (
    SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount,
           date_trunc('second', transaction_dt + INTERVAL 500 MILLISECONDS) AS transaction_dt,
           CAST(transaction_dt AS DATE) AS run_day
    FROM src_transactions
    WHERE transaction_dt >= TIMESTAMP '2025-09-29 00:00:00' AND transaction_dt < TIMESTAMP '2025-10-13 00:00:00'
      AND length(operation_id) <= 60 AND length(status) <= 30
      AND (country IS NULL OR length(country) <= 30)
      AND (transaction_type IS NULL OR length(transaction_type) <= 30)
),
cur_runs AS (
    SELECT DISTINCT date_trunc('second', date_update + INTERVAL 500 MILLISECONDS) AS date_update,
           currency_code, currency_code_with,
           CAST(ROUND(currency_with_div, 3) AS DECIMAL(5, 3)) AS currency_with_div,
           CAST(date_update AS DATE) AS run_day
    FROM src_currencies
    WHERE date_update >= TIMESTAMP '2025-09-29 00:00:00' AND date_update < TIMESTAMP '2025-10-13 00:00:00'
      AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL
      AND (currency_with_div IS NULL OR (ROUND(currency_with_div, 3) < 100 AND ROUND(currency_with_div, 3) >= -99.999))
),
-- Merging stg_transactions: what each day's run finds when the run of the day before was staged
-- (both), when it was not (alone), and what it leaves at midnight for the next day (carried).
tx_carried AS (SELECT * EXCLUDE (run_day) FROM tx_runs WHERE CAST(transaction_dt AS DATE) > run_day),
tx_own AS (SELECT * EXCLUDE (run_day) FROM tx_runs WHERE CAST(transaction_dt AS DATE) = run_day),
tx_after_carried AS (
    SELECT * FROM stg_transactions t WHERE NOT EXISTS (SELECT 1 FROM tx_carried b WHERE b.operation_id = t.operation_id AND b.account_number_from = t.account_number_from AND b.account_number_to = t.account_number_to AND b.transaction_dt = t.transaction_dt)
    UNION ALL SELECT * FROM tx_carried
),
tx_alone AS (
    SELECT * FROM stg_transactions t WHERE NOT EXISTS (SELECT 1 FROM tx_own b WHERE b.operation_id = t.operation_id AND b.account_number_from = t.account_number_from AND b.account_number_to = t.account_number_to AND b.transaction_dt = t.transaction_dt)
    UNION ALL SELECT * FROM tx_own
),
tx_both AS (
    SELECT * FROM tx_after_carried t WHERE NOT EXISTS (SELECT 1 FROM tx_own b WHERE b.operation_id = t.operation_id AND b.account_number_from = t.account_number_from AND b.account_number_to = t.account_number_to AND b.transaction_dt = t.transaction_dt)
    UNION ALL SELECT * FROM tx_own
),
tx_flags AS (
    SELECT d.day,
           d.day IN (SELECT CAST(transaction_dt AS DATE) FROM tx_both GROUP BY operation_id, transaction_dt, status HAVING COUNT(*) > 1) AS both_repeat,
           d.day IN (SELECT CAST(transaction_dt AS DATE) FROM tx_alone GROUP BY operation_id, transaction_dt, status HAVING COUNT(*) > 1) AS alone_repeat,
           d.day + 1 IN (SELECT CAST(transaction_dt AS DATE) FROM tx_after_carried GROUP BY operation_id, transaction_dt, status HAVING COUNT(*) > 1) AS carried_repeat
    FROM days d
),
tx_outcome AS (
    SELECT DATE '2025-09-28' AS day, FALSE AS staged
    UNION ALL
    SELECT f.day, NOT ((o.staged AND f.both_repeat) OR (NOT o.staged AND f.alone_repeat) OR f.carried_repeat)
    FROM tx_outcome o JOIN tx_flags f ON f.day = o.day + 1
),
tx_staged AS (SELECT r.* FROM tx_runs r JOIN tx_outcome o ON o.day = r.run_day AND o.staged),
tx_batch AS (
    SELECT * EXCLUDE (run_day) FROM tx_staged r
    WHERE NOT EXISTS (SELECT 1 FROM tx_staged b WHERE b.run_day > r.run_day AND b.operation_id = r.operation_id AND b.account_number_from = r.account_number_from AND b.account_number_to = r.account_number_to AND b.transaction_dt = r.transaction_dt)
),
new_tx AS (
    SELECT * FROM stg_transactions t WHERE NOT EXISTS (SELECT 1 FROM tx_staged b WHERE b.operation_id = t.operation_id AND b.account_number_from = t.account_number_from AND b.account_number_to = t.account_number_to AND b.transaction_dt = t.transaction_dt)
    UNION ALL SELECT * FROM tx_batch
),
-- Merging stg_currencies: what each day's run finds when the run of the day before was staged
-- (both), when it was not (alone), and what it leaves at midnight for the next day (carried).
cur_carried AS (SELECT * EXCLUDE (run_day) FROM cur_runs WHERE CAST(date_update AS DATE) > run_day),
cur_own AS (SELECT * EXCLUDE (run_day) FROM cur_runs WHERE CAST(date_update AS DATE) = run_day),
cur_after_carried AS (
    SELECT * FROM stg_currencies t WHERE NOT EXISTS (SELECT 1 FROM cur_carried b WHERE b.currency_code = t.currency_code AND b.currency_code_with = t.currency_code_with AND b.date_update = t.date_update)
    UNION ALL SELECT * FROM cur_carried
),
cur_alone AS (
    SELECT * FROM stg_currencies t WHERE NOT EXISTS (SELECT 1 FROM cur_own b WHERE b.currency_code = t.currency_code AND b.currency_code_with = t.currency_code_with AND b.date_update = t.date_update)
    UNION ALL SELECT * FROM cur_own
),
cur_both AS (
    SELECT * FROM cur_after_carried t WHERE NOT EXISTS (SELECT 1 FROM cur_own b WHERE b.currency_code = t.currency_code AND b.currency_code_with = t.currency_code_with AND b.date_update = t.date_update)
    UNION ALL SELECT * FROM cur_own
),
cur_flags AS (
    SELECT d.day,
           d.day IN (SELECT CAST(date_update AS DATE) FROM cur_both GROUP BY currency_code, currency_code_with, date_update HAVING COUNT(*) > 1) AS both_repeat,
           d.day IN (SELECT CAST(date_update AS DATE) FROM cur_alone GROUP BY currency_code, currency_code_with, date_update HAVING COUNT(*) > 1) AS alone_repeat,
           d.day + 1 IN (SELECT CAST(date_update AS DATE) FROM cur_after_carried GROUP BY currency_code, currency_code_with, date_update HAVING COUNT(*) > 1) AS carried_repeat
    FROM days d
),
cur_outcome AS (
    SELECT DATE '2025-09-28' AS day, FALSE AS staged
    UNION ALL
    SELECT f.day, NOT ((o.staged AND f.both_repeat) OR (NOT o.staged AND f.alone_repeat) OR f.carried_repeat)
    FROM cur_outcome o JOIN cur_flags f ON f.day = o.day + 1
),
cur_staged AS (SELECT r.* FROM cur_runs r JOIN cur_outcome o ON o.day = r.run_day AND o.staged),
cur_batch AS (
    SELECT * EXCLUDE (run_day) FROM cur_staged r
    WHERE NOT EXISTS (SELECT 1 FROM cur_staged b WHERE b.run_day > r.run_day AND b.currency_code = r.currency_code AND b.currency_code_with = r.currency_code_with AND b.date_update = r.date_update)
),
new_cur AS (
    SELECT * FROM stg_currencies t WHERE NOT EXISTS (SELECT 1 FROM cur_staged b WHERE b.currency_code = t.currency_code AND b.currency_code_with = t.currency_code_with AND b.date_update = t.date_update)
    UNION ALL SELECT * FROM cur_batch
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
      AND t.transaction_dt >= TIMESTAMP '2025-09-29 00:00:00' AND t.transaction_dt < TIMESTAMP '2025-10-13 00:00:00'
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
SELECT * FROM mart WHERE date_update NOT IN (SELECT date_update FROM bad_days)
