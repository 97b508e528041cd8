-- business_day: scheduler requests with the business day they process.
SELECT request_id, dag_id, logical_date, CAST(logical_date - INTERVAL 1 DAY AS DATE) AS business_day FROM run_requests
