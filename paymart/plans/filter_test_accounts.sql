-- filter_test_accounts: staged rows between real accounts.
SELECT * FROM stg_transactions WHERE account_number_from > 0 AND account_number_to > 0
