-- amount_sign_anomalies: staged rows whose amount sign disagrees with their direction.
SELECT operation_id, transaction_dt, status, transaction_type, amount,
       CASE WHEN transaction_type LIKE '%\_incoming' ESCAPE '\' THEN 'incoming' ELSE 'outgoing' END AS direction
FROM stg_transactions
WHERE (transaction_type LIKE '%\_incoming' ESCAPE '\' AND amount < 0)
   OR (transaction_type LIKE '%\_outgoing' ESCAPE '\' AND amount > 0)
