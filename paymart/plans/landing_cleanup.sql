-- landing_cleanup: every landed file, removed when the latest staging request of its day succeeded.
WITH latest AS (
    SELECT logical_date - 1 AS business_day, arg_max(state, (requested_at, request_id)) AS state
    FROM run_requests WHERE dag_id = 'staging_load' GROUP BY logical_date
)
SELECT l.table_name, l.business_day, l.source_file, COUNT(*) AS records,
       l.business_day IN (SELECT business_day FROM latest WHERE state = 'success') AS removed
FROM landing_lines l
GROUP BY l.table_name, l.business_day, l.source_file
