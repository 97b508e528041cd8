"""Declared schemas, keys and business constants of the payments tables.

Schemas are always declared, never inferred: the source replica, the landed CSV files
and the staged tables all bind to these ``StructType``s by column name.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The dollar: rates quoted against this currency code convert amounts to dollars.
DOLLAR_CODE = 420

# Statuses of a transaction event, as documented for the source system.
STATUSES = ("queued", "in_progress", "blocked", "done", "chargeback")

# Transaction types documented for the source system.
TRANSACTION_TYPES = (
    "authorisation",
    "sbp_incoming",
    "sbp_outgoing",
    "transfer_incoming",
    "transfer_outgoing",
    "c2a_incoming",
    "c2b_partner_incoming",
    "c2b_partner_outgoing",
)

# Transaction types the global_metrics mart counts.
COUNTED_TYPES = (
    "c2a_incoming",
    "c2b_partner_incoming",
    "sbp_incoming",
    "sbp_outgoing",
    "transfer_incoming",
    "transfer_outgoing",
)

DONE = "done"
CHARGEBACK = "chargeback"

# The business day of a partitioned table is stored in this column.
DAY = "day"

TX_COLUMNS = (
    "operation_id",
    "account_number_from",
    "account_number_to",
    "currency_code",
    "country",
    "status",
    "transaction_type",
    "amount",
    "transaction_dt",
)

RATE_COLUMNS = ("date_update", "currency_code", "currency_code_with", "currency_with_div")

MART_COLUMNS = (
    "date_update",
    "currency_from",
    "amount_total",
    "cnt_transactions",
    "cnt_accounts_make_transactions",
    "avg_transactions_per_account",
)

SRC_TRANSACTIONS = T.StructType(
    [
        T.StructField("operation_id", T.StringType()),
        T.StructField("account_number_from", T.LongType()),
        T.StructField("account_number_to", T.LongType()),
        T.StructField("currency_code", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("transaction_dt", T.TimestampNTZType()),
        T.StructField("replicated_at", T.TimestampNTZType()),
    ]
)

STG_TRANSACTIONS = T.StructType([f for f in SRC_TRANSACTIONS.fields if f.name in TX_COLUMNS])

SRC_CURRENCIES = T.StructType(
    [
        T.StructField("date_update", T.TimestampNTZType()),
        T.StructField("currency_code", T.LongType()),
        T.StructField("currency_code_with", T.LongType()),
        T.StructField("currency_with_div", T.DecimalType(12, 6)),
    ]
)

STG_CURRENCIES = T.StructType(
    [
        T.StructField("date_update", T.TimestampNTZType()),
        T.StructField("currency_code", T.LongType()),
        T.StructField("currency_code_with", T.LongType()),
        T.StructField("currency_with_div", T.DecimalType(5, 3)),
    ]
)

GLOBAL_METRICS = T.StructType(
    [
        T.StructField("date_update", T.TimestampNTZType()),
        T.StructField("currency_from", T.LongType()),
        T.StructField("amount_total", T.DecimalType(18, 2)),
        T.StructField("cnt_transactions", T.LongType()),
        T.StructField("cnt_accounts_make_transactions", T.LongType()),
        T.StructField("avg_transactions_per_account", T.DecimalType(16, 2)),
    ]
)

LANDING_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("business_day", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line_text", T.StringType()),
    ]
)

RUN_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("logical_date", T.DateType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("state", T.StringType()),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("business_day", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("raw_record", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Declared schema of every table the jobs read, by table name.
TABLE_SCHEMAS = {
    "src_transactions": SRC_TRANSACTIONS,
    "stg_transactions": STG_TRANSACTIONS,
    "src_currencies": SRC_CURRENCIES,
    "stg_currencies": STG_CURRENCIES,
    "landing_lines": LANDING_LINES,
    "run_requests": RUN_REQUESTS,
    "global_metrics": GLOBAL_METRICS,
}


@dataclass(frozen=True)
class TableSpec:
    """What the generic load operators need to know about one staged table."""

    name: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    merge_key: tuple[str, ...]
    time_column: str
    not_null: tuple[str, ...]
    max_lengths: dict[str, int] = field(default_factory=dict)
    sort_columns: tuple[str, ...] = ()
    spread_columns: tuple[str, ...] = ()
    bloom_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.schema.fieldNames())


TRANSACTIONS = TableSpec(
    name="transactions",
    schema=STG_TRANSACTIONS,
    primary_key=("operation_id", "transaction_dt", "status"),
    merge_key=("operation_id", "account_number_from", "account_number_to", "transaction_dt"),
    time_column="transaction_dt",
    not_null=("operation_id", "transaction_dt", "status"),
    max_lengths={"operation_id": 60, "country": 30, "status": 30, "transaction_type": 30},
    sort_columns=("transaction_dt", "currency_code"),
    bloom_columns=("operation_id",),
)

CURRENCIES = TableSpec(
    name="currencies",
    schema=STG_CURRENCIES,
    primary_key=("currency_code", "currency_code_with", "date_update"),
    merge_key=("currency_code", "currency_code_with", "date_update"),
    time_column="date_update",
    not_null=("currency_code", "currency_code_with", "date_update"),
    sort_columns=("date_update", "currency_code"),
)

CHARGEBACK_EVENTS = TableSpec(
    name="chargeback_index",
    schema=T.StructType([T.StructField("operation_id", T.StringType()), T.StructField("transaction_dt", T.TimestampNTZType())]),
    primary_key=("operation_id", "transaction_dt"),
    merge_key=(),
    time_column="transaction_dt",
    not_null=("operation_id", "transaction_dt"),
    sort_columns=("operation_id",),
)

MART = TableSpec(
    name="global_metrics",
    schema=GLOBAL_METRICS,
    primary_key=("date_update", "currency_from"),
    merge_key=(),
    time_column="date_update",
    not_null=("date_update", "currency_from", "amount_total", "cnt_transactions"),
    sort_columns=("currency_from",),
)
