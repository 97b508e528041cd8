-- merge_key_conflicts: staged merge keys held by several rows, with their statuses.
SELECT operation_id, account_number_from, account_number_to, transaction_dt, COUNT(*) AS n,
       array_to_string(list_sort(list_distinct(list(status))), ',') AS statuses
FROM stg_transactions
WHERE operation_id IS NOT NULL AND account_number_from IS NOT NULL AND account_number_to IS NOT NULL
  AND transaction_dt IS NOT NULL
GROUP BY ALL HAVING COUNT(*) > 1
