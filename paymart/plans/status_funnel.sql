-- status_funnel: per day and status, events, operations and share of the day's events.
WITH per AS (
    SELECT CAST(transaction_dt AS DATE) AS business_day, status, COUNT(*) AS events,
           COUNT(DISTINCT operation_id) AS operations
    FROM stg_transactions GROUP BY ALL
)
SELECT *, events / SUM(events) OVER (PARTITION BY business_day) AS share FROM per
