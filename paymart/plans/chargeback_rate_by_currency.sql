-- chargeback_rate_by_currency: share of completed operations later charged back.
WITH first_done AS (
    SELECT operation_id, MIN(transaction_dt) AS done_at FROM stg_transactions WHERE status = 'done' GROUP BY operation_id
),
done_ops AS (
    SELECT f.operation_id, f.done_at,
           (SELECT MIN(t.currency_code) FROM stg_transactions t
             WHERE t.operation_id = f.operation_id AND t.status = 'done' AND t.transaction_dt = f.done_at) AS currency_code,
           EXISTS (SELECT 1 FROM stg_transactions c WHERE c.operation_id = f.operation_id AND c.status = 'chargeback') AS cb
    FROM first_done f
)
SELECT CAST(done_at AS DATE) AS business_day, currency_code, COUNT(*) AS done_ops,
       COUNT(*) FILTER (WHERE cb) AS charged_back_ops,
       (COUNT(*) FILTER (WHERE cb)) / COUNT(*) AS rate
FROM done_ops GROUP BY ALL
