-- reconcile_source_staged: per day, rows only in the source, only staged, changed and matched.
WITH rounded AS (
    SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount,
           date_trunc('second', transaction_dt + INTERVAL 500 MILLISECONDS) AS transaction_dt
    FROM src_transactions WHERE transaction_dt IS NOT NULL
),
j AS (
    SELECT s.transaction_dt AS s_dt, t.transaction_dt AS t_dt, s.operation_id IS NOT NULL AS s_in, t.operation_id IS NOT NULL AS t_in,
           s.currency_code IS DISTINCT FROM t.currency_code OR s.country IS DISTINCT FROM t.country
           OR s.transaction_type IS DISTINCT FROM t.transaction_type OR s.amount IS DISTINCT FROM t.amount AS differs
    FROM rounded s FULL OUTER JOIN stg_transactions t
      ON s.operation_id IS NOT DISTINCT FROM t.operation_id
     AND s.account_number_from IS NOT DISTINCT FROM t.account_number_from
     AND s.account_number_to IS NOT DISTINCT FROM t.account_number_to
     AND s.transaction_dt IS NOT DISTINCT FROM t.transaction_dt
     AND s.status IS NOT DISTINCT FROM t.status
)
SELECT CAST(COALESCE(s_dt, t_dt) AS DATE) AS business_day,
       COUNT(*) FILTER (WHERE s_in AND NOT t_in) AS source_only,
       COUNT(*) FILTER (WHERE t_in AND NOT s_in) AS staged_only,
       COUNT(*) FILTER (WHERE s_in AND t_in AND differs) AS changed,
       COUNT(*) FILTER (WHERE s_in AND t_in) AS matched
FROM j GROUP BY ALL
