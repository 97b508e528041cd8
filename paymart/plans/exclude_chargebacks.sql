-- exclude_chargebacks: staged rows of operations never charged back.
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
       transaction_type, amount, transaction_dt
FROM stg_transactions t
WHERE NOT EXISTS (SELECT 1 FROM stg_transactions c WHERE c.status = 'chargeback' AND c.operation_id = t.operation_id)
