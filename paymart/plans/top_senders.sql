-- top_senders: per currency, the ten senders with the largest absolute dollar volume.
WITH chargeback AS (
    SELECT DISTINCT operation_id FROM stg_transactions WHERE status = 'chargeback'
),
counted AS (
    SELECT t.*, CAST(t.transaction_dt AS DATE) AS business_day
    FROM stg_transactions t
    WHERE t.status = 'done' AND t.account_number_from > 0 AND t.account_number_to > 0
      AND t.transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming',
                                 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
      AND t.transaction_dt IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM chargeback c WHERE c.operation_id = t.operation_id)
),
usd AS (
    SELECT c.currency_code, c.account_number_from, c.operation_id,
           abs(CAST(c.amount AS DECIMAL(20, 0)) * COALESCE(r.currency_with_div, CAST(1 AS DECIMAL(5, 3)))) AS v
    FROM counted c
    LEFT JOIN stg_currencies r
      ON r.currency_code_with = 420 AND r.currency_code = c.currency_code
     AND CAST(r.date_update AS DATE) = c.business_day
    WHERE c.currency_code IS NOT NULL
),
per AS (
    SELECT currency_code, account_number_from, CAST(SUM(v) AS DECIMAL(18, 2)) AS usd_volume,
           COUNT(DISTINCT operation_id) AS operations
    FROM usd GROUP BY ALL
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY currency_code ORDER BY usd_volume DESC, account_number_from) AS rank
    FROM per
)
SELECT currency_code, CAST(rank AS INTEGER) AS rank, account_number_from, usd_volume, operations
FROM ranked WHERE rank <= 10
