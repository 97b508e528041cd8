-- row_number_by_arrival: source rows numbered within identical rows by arrival.
SELECT *, CAST(ROW_NUMBER() OVER (
    PARTITION BY operation_id, account_number_from, account_number_to, currency_code, country,
                 status, transaction_type, amount, transaction_dt
    ORDER BY replicated_at) AS INTEGER) AS rnum
FROM src_transactions
