-- filter_types: staged rows of the counted transaction types.
SELECT * FROM stg_transactions
WHERE transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming', 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
