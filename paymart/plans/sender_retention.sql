-- sender_retention: weekly cohorts of sending accounts and how many are active in later weeks.
WITH counted AS (
    SELECT *, CAST(transaction_dt AS DATE) AS business_day FROM stg_transactions t
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
      AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming',
                               'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
      AND NOT EXISTS (SELECT 1 FROM stg_transactions c WHERE c.status = 'chargeback' AND c.operation_id = t.operation_id)
),
active AS (SELECT DISTINCT account_number_from AS account, CAST(date_trunc('week', business_day) AS DATE) AS week FROM counted),
cohort AS (SELECT account, MIN(week) AS cohort_week FROM active GROUP BY account),
size AS (SELECT cohort_week, COUNT(*) AS cohort_accounts FROM cohort GROUP BY cohort_week)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, a.week) / 7 AS INT) AS weeks_later,
       ANY_VALUE(s.cohort_accounts) AS cohort_accounts, COUNT(*) AS active_accounts,
       COUNT(*) / CAST(ANY_VALUE(s.cohort_accounts) AS DOUBLE) AS share
FROM active a JOIN cohort c USING (account) JOIN size s USING (cohort_week)
GROUP BY c.cohort_week, weeks_later
