-- operation_latest_status: each operation's latest event and its number of events.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY operation_id
        ORDER BY transaction_dt DESC NULLS LAST,
                 CASE status WHEN 'chargeback' THEN 5 WHEN 'done' THEN 4 WHEN 'blocked' THEN 3
                             WHEN 'in_progress' THEN 2 WHEN 'queued' THEN 1 ELSE 0 END DESC,
                 status ASC) AS rn,
           COUNT(*) OVER (PARTITION BY operation_id) AS events
    FROM stg_transactions
)
SELECT operation_id, status, transaction_dt, currency_code, amount, events FROM ranked WHERE rn = 1
