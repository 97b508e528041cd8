-- status_text_anomalies: undocumented status and type spellings, with counts.
WITH v AS (
    SELECT 'status' AS column_name, status AS value FROM src_transactions
    UNION ALL SELECT 'transaction_type', transaction_type FROM src_transactions
),
doc AS (
    SELECT 'status' AS column_name, unnest(['queued', 'in_progress', 'blocked', 'done', 'chargeback']) AS value
    UNION ALL
    SELECT 'transaction_type', unnest(['authorisation', 'sbp_incoming', 'sbp_outgoing', 'transfer_incoming',
                                       'transfer_outgoing', 'c2a_incoming', 'c2b_partner_incoming', 'c2b_partner_outgoing'])
)
SELECT v.column_name, v.value, COUNT(*) AS rows,
       (SELECT d.value FROM doc d WHERE d.column_name = v.column_name
         AND d.value = lower(regexp_replace(v.value, '^\s+|\s+$', '', 'g'))) AS normalized
FROM v
WHERE v.value IS NULL OR NOT EXISTS (SELECT 1 FROM doc d WHERE d.column_name = v.column_name AND d.value = v.value)
GROUP BY ALL
