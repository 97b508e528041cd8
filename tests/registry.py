"""The queries the tests run by name, each a library function of (spark, base_dir)."""

from __future__ import annotations

from paymart.plans import (
    accounts,
    analytics,
    currency_checks,
    file_jobs,
    jobs,
    landing_care,
    load_reports,
    mart_audit,
    mart_reports,
    models,
    operations,
    quality,
    repair,
    steps,
    transfers,
)

QUERIES = {
    "global_metrics": mart_reports.global_metrics,
    "chargeback_operations": mart_reports.chargeback_operations,
    "exclude_chargebacks": mart_reports.exclude_chargebacks,
    "mart_input_rows": mart_reports.mart_input_rows,
    "join_daily_rate": mart_reports.join_daily_rate,
    "account_daily_activity": mart_reports.account_daily_activity,
    "daily_totals": mart_reports.daily_totals,
    "type_mix": mart_reports.type_mix,
    "monthly_global_metrics": mart_reports.monthly_global_metrics,
    "conform_transactions": load_reports.conform_transactions,
    "conform_currencies": load_reports.conform_currencies,
    "dedup_transactions": load_reports.dedup_transactions,
    "dedup_currencies": load_reports.dedup_currencies,
    "duplicate_rows": load_reports.duplicate_rows,
    "row_number_by_arrival": load_reports.row_number_by_arrival,
    "assign_load_id": load_reports.assign_load_id,
    "upsert_transactions": load_reports.upsert_transactions,
    "upsert_currencies": load_reports.upsert_currencies,
    "merge_match": load_reports.merge_match,
    "check_primary_key": load_reports.check_primary_key,
    "check_not_null": load_reports.check_not_null,
    "mart_constraint_check": load_reports.mart_constraint_check,
    "stage_transactions": jobs.stage_transactions,
    "stage_currencies": jobs.stage_currencies,
    "refresh_global_metrics": jobs.refresh_global_metrics,
    "daily_run": jobs.daily_run,
    "backfill": jobs.backfill,
    "partitioned_write": jobs.partitioned_write,
    "delete_day": jobs.delete_day,
    "insert_select": jobs.insert_select,
    "table_scan": steps.table_scan,
    "table_create": steps.table_create,
    "filter_day": steps.filter_day,
    "filter_test_accounts": steps.filter_test_accounts,
    "filter_status": steps.filter_status,
    "filter_types": steps.filter_types,
    "filter_usd_rates": steps.filter_usd_rates,
    "project_rename": steps.project_rename,
    "group_day_currency": steps.group_day_currency,
    "amount_total": steps.amount_total,
    "cnt_transactions": steps.cnt_transactions,
    "cnt_accounts": steps.cnt_accounts,
    "avg_per_account": steps.avg_per_account,
    "format_day": steps.format_day,
    "parse_day": steps.parse_day,
    "partition_day": steps.partition_day,
    "day_of_year": steps.day_of_year,
    "business_day": steps.business_day,
    "hash_distribute": steps.hash_distribute,
    "chargeback_risk_model": models.chargeback_risk_model,
    "daily_volume_forecast": models.daily_volume_forecast,
    "transfer_graph_components": analytics.transfer_graph_components,
    "approx_global_metrics": analytics.approx_global_metrics,
    "approx_amount_quantiles": analytics.approx_amount_quantiles,
    "approx_top_senders": analytics.approx_top_senders,
    "operation_latest_status": operations.operation_latest_status,
    "operation_lifecycle": operations.operation_lifecycle,
    "time_to_done": operations.time_to_done,
    "status_funnel": operations.status_funnel,
    "chargeback_rate_by_currency": operations.chargeback_rate_by_currency,
    "blocked_operations": operations.blocked_operations,
    "top_senders": operations.top_senders,
    "new_accounts_daily": operations.new_accounts_daily,
    "missing_rate_days": quality.missing_rate_days,
    "multiple_rate_days": quality.multiple_rate_days,
    "rate_out_of_range": quality.rate_out_of_range,
    "source_duplicates_report": quality.source_duplicates_report,
    "merge_key_conflicts": quality.merge_key_conflicts,
    "late_arrivals": quality.late_arrivals,
    "test_account_activity": quality.test_account_activity,
    "amount_sign_anomalies": quality.amount_sign_anomalies,
    "status_text_anomalies": quality.status_text_anomalies,
    "stale_staged_rows": quality.stale_staged_rows,
    "reconcile_source_staged": quality.reconcile_source_staged,
    "days_to_restate": quality.days_to_restate,
    "pending_business_days": quality.pending_business_days,
    "extract_transactions_day": file_jobs.extract_transactions_day,
    "extract_partitioned": file_jobs.extract_partitioned,
    "extract_currencies_day": file_jobs.extract_currencies_day,
    "csv_export_transactions": file_jobs.csv_export_transactions,
    "csv_export_currencies": file_jobs.csv_export_currencies,
    "csv_load_transactions": file_jobs.csv_load_transactions,
    "csv_load_currencies": file_jobs.csv_load_currencies,
    "csv_rejects": file_jobs.csv_rejects,
    "load_report": file_jobs.load_report,
    "stage_transactions_from_files": file_jobs.stage_transactions_from_files,
    "stage_currencies_from_files": file_jobs.stage_currencies_from_files,
    "quarantine_report": landing_care.quarantine_report,
    "landing_cleanup": landing_care.landing_cleanup,
    "mart_restatement_diff": mart_audit.mart_restatement_diff,
    "mart_exclusions": mart_audit.mart_exclusions,
    "account_ledger": accounts.account_ledger,
    "sender_retention": accounts.sender_retention,
    "implied_dollar_rates": currency_checks.implied_dollar_rates,
    "country_currency_check": currency_checks.country_currency_check,
    "conversion_errors": mart_audit.conversion_errors,
    "mart_day_settling": mart_audit.mart_day_settling,
    "two_sided_transfers": transfers.two_sided_transfers,
    "trace_charged_back_money": transfers.trace_charged_back_money,
    "repair_staged_transactions": repair.repair_staged_transactions,
}
