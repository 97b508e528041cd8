-- operation_lifecycle: first time of each status per operation.
SELECT operation_id, MIN(transaction_dt) AS first_seen, MAX(transaction_dt) AS last_seen,
       MIN(transaction_dt) FILTER (WHERE status = 'queued') AS queued_at,
       MIN(transaction_dt) FILTER (WHERE status = 'in_progress') AS in_progress_at,
       MIN(transaction_dt) FILTER (WHERE status = 'done') AS done_at,
       MIN(transaction_dt) FILTER (WHERE status = 'blocked') AS blocked_at,
       MIN(transaction_dt) FILTER (WHERE status = 'chargeback') AS chargeback_at,
       COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('queued', 'in_progress', 'blocked', 'done', 'chargeback')) AS other_statuses
FROM stg_transactions GROUP BY operation_id
