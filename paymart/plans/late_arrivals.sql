-- late_arrivals: per day, source rows replicated after the day's extract (next midnight + 30 minutes).
WITH s AS (
    SELECT CAST(transaction_dt AS DATE) AS business_day, replicated_at,
           CAST(CAST(transaction_dt AS DATE) + 1 AS TIMESTAMP) + INTERVAL 30 MINUTE AS extract_at
    FROM src_transactions WHERE transaction_dt IS NOT NULL
)
SELECT business_day, COUNT(*) AS rows, COUNT(*) FILTER (WHERE replicated_at > extract_at) AS late_rows,
       MAX((epoch_us(replicated_at) - epoch_us(extract_at)) / 3600000000.0) FILTER (WHERE replicated_at > extract_at) AS max_delay_hours
FROM s GROUP BY ALL
