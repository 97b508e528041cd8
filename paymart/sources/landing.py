"""Parsing landed CSV records (one row per record in ``landing_lines``) into typed rows.

Tokenising is Spark's own CSV parser (``from_csv``: comma delimiter, double quotes doubled
inside quotes, line breaks allowed inside quotes, empty field is NULL). Typing is explicit
and strict, because the CSV reader's own number parsing is lenient (it would read the
quoted rate ``"1,05"`` as 105): each field must match its pattern and fit its type, and a
record must have exactly the expected number of fields. Every data record ends up either
parsed or rejected with a reason, never both and never neither.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
PARSE_REASON = "parse_reason"

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,6})?\z"

# Field layout of each landed table, in file order: (name, kind, Spark type).
LAYOUTS = {
    "transactions": (
        ("operation_id", "text", "string"),
        ("account_number_from", "whole", "bigint"),
        ("account_number_to", "whole", "bigint"),
        ("currency_code", "whole", "bigint"),
        ("country", "text", "string"),
        ("status", "text", "string"),
        ("transaction_type", "text", "string"),
        ("amount", "whole", "bigint"),
        ("transaction_dt", "timestamp", "timestamp_ntz"),
    ),
    "currencies": (
        ("date_update", "timestamp", "timestamp_ntz"),
        ("currency_code", "whole", "bigint"),
        ("currency_code_with", "whole", "bigint"),
        ("currency_with_div", "decimal", "decimal(12,6)"),
    ),
}

CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
}


def _valid(raw: Column, kind: str, spark_type: str) -> Column:
    """True when a non-NULL field text is acceptable for its kind."""
    if kind == "text":
        return F.lit(True)
    pattern = {"whole": WHOLE_NUMBER, "timestamp": TIMESTAMP_TEXT, "decimal": PLAIN_DECIMAL}[kind]
    return raw.rlike(pattern) & raw.try_cast(spark_type).isNotNull()


def string_schema(table: str) -> str:
    """DDL of ``table``'s fields, all as text, plus the corrupt-record column."""
    return ", ".join(f"`{name}` STRING" for name, _, _ in LAYOUTS[table]) + f", `{CORRUPT}` STRING"


def type_fields(tokens: DataFrame, table: str, fields: str, keep: list[str]) -> DataFrame:
    """From a struct column ``fields`` of text fields (and the corrupt-record marker), the
    typed fields and ``parse_reason`` (NULL when every rule passes), plus ``keep`` columns."""
    layout = LAYOUTS[table]
    checks = [(F.col(f"{fields}.{CORRUPT}").isNotNull(), f"expected {len(layout)} fields")]
    for name, kind, spark_type in layout:
        raw = F.col(f"{fields}.{name}")
        checks.append((raw.isNotNull() & ~_valid(raw, kind, spark_type), f"bad {kind} in {name}"))
    reason = F.concat_ws("; ", *[F.when(c, F.lit(t)) for c, t in checks])
    typed = [
        F.when(F.col(PARSE_REASON).isNull(), F.col(f"{fields}.{name}").try_cast(spark_type)).alias(name)
        for name, _, spark_type in layout
    ]
    return tokens.withColumn(PARSE_REASON, F.when(reason != "", reason)).select(*keep, *typed, PARSE_REASON)


def parse_records(lines: DataFrame, table: str) -> DataFrame:
    """Data records of ``table`` (header records, ``line_no`` 1, skipped) with their typed
    fields and ``parse_reason`` (NULL when the record parsed). Landing columns are kept."""
    records = lines.where((F.col("table_name") == table) & (F.col("line_no") > 1))
    tokens = records.withColumn("_fields", F.from_csv(F.col("line_text"), string_schema(table), CSV_OPTIONS))
    typed = type_fields(tokens, table, "_fields", list(lines.columns))
    blank = F.trim(F.coalesce("line_text", F.lit(""))) == ""
    missing = F.lit(f"expected {len(LAYOUTS[table])} fields")
    return typed.withColumn(PARSE_REASON, F.when(blank, missing).otherwise(F.col(PARSE_REASON)))


def parsed_rows(lines: DataFrame, table: str) -> DataFrame:
    """Records that parsed: ``source_file``, ``line_no`` and the typed fields in file order."""
    names = [name for name, _, _ in LAYOUTS[table]]
    p = parse_records(lines, table)
    return p.where(F.col(PARSE_REASON).isNull()).select("source_file", "line_no", *names)


def rejected_records(lines: DataFrame, tables=tuple(LAYOUTS)) -> DataFrame:
    """Every data record of the given tables that does not parse, with its raw text."""
    parts = [
        parse_records(lines, t)
        .where(F.col(PARSE_REASON).isNotNull())
        .select(
            "table_name",
            "business_day",
            "source_file",
            "line_no",
            F.col("line_text").alias("raw_record"),
            F.col(PARSE_REASON).alias("reason"),
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def load_report(lines: DataFrame) -> DataFrame:
    """Per table and business day of landed files: files, data records, parsed, rejected,
    and repeated parsed rows (parsed minus distinct parsed business rows)."""
    files = lines.groupBy("table_name", "business_day").agg(F.count_distinct("source_file").alias("files"))
    parts = []
    for table, layout in LAYOUTS.items():
        names = [n for n, _, _ in layout]
        p = parse_records(lines, table)
        counts = p.groupBy("table_name", "business_day").agg(
            F.count(F.lit(1)).alias("data_records"),
            F.count_if(F.col(PARSE_REASON).isNull()).alias("parsed"),
            F.count_if(F.col(PARSE_REASON).isNotNull()).alias("rejected"),
        )
        distinct = (
            p.where(F.col(PARSE_REASON).isNull())
            .select("table_name", "business_day", *names)
            .distinct()
            .groupBy("table_name", "business_day")
            .agg(F.count(F.lit(1)).alias("distinct_rows"))
        )
        parts.append(counts.join(distinct, ["table_name", "business_day"], "left"))
    per_day = reduce(DataFrame.unionByName, parts)
    return files.join(per_day, ["table_name", "business_day"], "left").select(
        "table_name",
        "business_day",
        "files",
        F.coalesce("data_records", F.lit(0)).alias("data_records"),
        F.coalesce("parsed", F.lit(0)).alias("parsed"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
        (F.coalesce("parsed", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).alias("duplicate_rows"),
    )
