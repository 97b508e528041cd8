-- pending_business_days: jobs and logical dates whose latest request did not succeed.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY dag_id, logical_date ORDER BY requested_at DESC, request_id DESC) AS rn,
           COUNT(*) OVER (PARTITION BY dag_id, logical_date) AS attempts
    FROM run_requests
)
SELECT dag_id, logical_date, CAST(logical_date - INTERVAL 1 DAY AS DATE) AS business_day, state AS last_state, attempts
FROM ranked WHERE rn = 1 AND state <> 'success'
