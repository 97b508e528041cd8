-- mart_day_settling: operations that start and stop counting for a day, by days after that day.
WITH stops AS (
    SELECT operation_id, CAST(MIN(replicated_at) AS DATE) AS stopped FROM src_transactions
    WHERE status = 'chargeback' GROUP BY ALL
),
starts AS (
    SELECT operation_id, CAST(transaction_dt AS DATE) AS business_day, CAST(MIN(replicated_at) AS DATE) AS started
    FROM src_transactions
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0 AND transaction_dt IS NOT NULL
      AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming',
                               'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
    GROUP BY ALL
),
counting AS (
    SELECT business_day, started, stopped FROM starts LEFT JOIN stops USING (operation_id)
    WHERE stopped IS NULL OR stopped > started
),
days AS (
    SELECT business_day, started AS changed FROM counting
    UNION
    SELECT business_day, stopped FROM counting WHERE stopped IS NOT NULL
),
figures AS (
    SELECT d.business_day, d.changed, COUNT(*) FILTER (started = changed) AS added, COUNT(*) FILTER (stopped = changed) AS removed,
           COUNT(*) FILTER (started <= changed AND (stopped IS NULL OR stopped > changed)) AS operations,
           COUNT(*) FILTER (stopped IS NULL) AS final
    FROM days d JOIN counting c ON c.business_day = d.business_day GROUP BY ALL
)
SELECT business_day, CAST(changed - business_day AS INTEGER) AS days_later, added, removed, operations,
       CASE WHEN final > 0 THEN operations / final END AS share
FROM figures
