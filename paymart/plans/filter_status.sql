-- filter_status: staged rows with status exactly 'done'.
SELECT * FROM stg_transactions WHERE status = 'done'
