-- time_to_done: per day of first queueing and type, seconds from queued to the first done after it.
WITH q AS (
    SELECT operation_id, MIN(transaction_dt) AS queued_at FROM stg_transactions WHERE status = 'queued' GROUP BY operation_id
),
d AS (
    SELECT q.operation_id, q.queued_at, MIN(t.transaction_dt) AS done_at
    FROM q JOIN stg_transactions t ON t.operation_id = q.operation_id AND t.status = 'done' AND t.transaction_dt >= q.queued_at
    GROUP BY q.operation_id, q.queued_at
),
typed AS (
    SELECT d.*, (SELECT MIN(t.transaction_type) FROM stg_transactions t
                 WHERE t.operation_id = d.operation_id AND t.status = 'done' AND t.transaction_dt = d.done_at) AS transaction_type
    FROM d
)
SELECT CAST(queued_at AS DATE) AS business_day, transaction_type, COUNT(*) AS operations,
       AVG(epoch(done_at) - epoch(queued_at)) AS avg_seconds,
       CAST(MAX(epoch(done_at) - epoch(queued_at)) AS BIGINT) AS max_seconds
FROM typed GROUP BY ALL
