-- two_sided_transfers: transfers recorded as outgoing and as incoming, and the amount moved once.
WITH records AS (
    SELECT DISTINCT operation_id, CAST(transaction_dt AS DATE) AS business_day, currency_code,
           account_number_from, account_number_to, ABS(CAST(amount AS HUGEINT)) AS size,
           transaction_type LIKE '%incoming' AS is_incoming
    FROM stg_transactions t
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0 AND amount IS NOT NULL
      AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming',
                               'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
      AND NOT EXISTS (SELECT 1 FROM stg_transactions c WHERE c.status = 'chargeback' AND c.operation_id = t.operation_id)
),
numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY business_day, currency_code, account_number_from, account_number_to,
                                              size, is_incoming ORDER BY operation_id) AS n
    FROM records
),
-- The n-th incoming record of a kind is the partner of the n-th outgoing one.
paired AS (
    SELECT r.*, r.is_incoming AND EXISTS (
        SELECT 1 FROM numbered o
        WHERE NOT o.is_incoming AND o.n = r.n AND o.business_day = r.business_day AND o.size = r.size
          AND o.currency_code IS NOT DISTINCT FROM r.currency_code
          AND o.account_number_from = r.account_number_from AND o.account_number_to = r.account_number_to) AS has_partner
    FROM numbered r
)
SELECT business_day, currency_code,
       COUNT(*) FILTER (is_incoming) AS incoming, COUNT(*) FILTER (NOT is_incoming) AS outgoing,
       COUNT(*) FILTER (has_partner) AS pairs,
       CAST(SUM(CASE WHEN has_partner THEN 0 ELSE size END) AS DECIMAL(38, 0)) AS moved_amount
FROM paired GROUP BY ALL
