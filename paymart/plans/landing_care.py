"""Jobs that look after what the loads leave behind: rejected rows and landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators import cleaning
from paymart.operators.cleaning import REASON
from paymart.operators.run_files import RunFolder
from paymart.plans.file_jobs import landed_batch
from paymart.plans.staging import BATCH_DAY, FILES, REPLICA, reject_rows
from paymart.plans.warehouse import Warehouse
from paymart.schemas import CURRENCIES, RATE_COLUMNS, TRANSACTIONS, TX_COLUMNS, TableSpec
from paymart.session import new_work_dir
from paymart.sources.landed_files import FILE_KEY, LandedFiles
from paymart.sources.tables import read_table

STAGING_JOB = "staging_load"


def file_rejects(wh: Warehouse, load_name: str, spec: TableSpec, conformed: DataFrame, business_day: Column) -> None:
    """File only the rejects of a conformed batch, without staging the rest."""
    rejected = conformed.withColumn(BATCH_DAY, business_day).where(F.col(REASON).isNotNull())
    wh.quarantine(load_name, spec.name, reject_rows(rejected, list(spec.columns)), [])


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in the reject table per feed, table, business day and reason, after every source
    row and every landed record has been through the checks of staging. Source rows without
    a time are extracted by no run and so are not rejected by one either."""
    wh = Warehouse(spark, new_work_dir(spark, "quarantine"))
    events = read_table(spark, base_dir, "src_transactions").select(*TX_COLUMNS, F.to_date("transaction_dt").alias("_day"))
    events = cleaning.conform_transactions(events.where("_day is not null"), required=TRANSACTIONS.not_null)
    file_rejects(wh, REPLICA, TRANSACTIONS, events, F.col("_day"))
    rates = read_table(spark, base_dir, "src_currencies").select(*RATE_COLUMNS, F.to_date("date_update").alias("_day"))
    file_rejects(wh, REPLICA, CURRENCIES, cleaning.conform_currencies(rates.where("_day is not null")), F.col("_day"))
    lines = read_table(spark, base_dir, "landing_lines")
    for spec in (TRANSACTIONS, CURRENCIES):
        file_rejects(wh, FILES, spec, landed_batch(lines, spec.name), F.col("business_day"))
    return rejects_by_reason(wh)


def rejects_by_reason(wh: Warehouse) -> DataFrame:
    """Number of rows in the reject table per load, table, business day and reason."""
    return (
        wh.rejected()
        .groupBy(F.col("load_name").alias("feed"), "table_name", "business_day", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def staged_days(requests: DataFrame) -> DataFrame:
    """Business days whose latest staging request succeeded. A run processes the day before
    its logical date."""
    latest = F.max(F.struct("requested_at", "request_id", "state")).alias("latest")
    return (
        requests.where(F.col("dag_id") == STAGING_JOB)
        .groupBy(F.date_sub("logical_date", 1).alias("business_day"))
        .agg(latest)
        .where("latest.state = 'success'")
        .select("business_day")
    )


def clean_up(files: LandedFiles, requests: DataFrame) -> list:
    """Remove the landed files of staged days and return those days. Only the list of days,
    one per day with landed files, reaches the driver."""
    landed = files.read().select("business_day").distinct()
    days = [r.business_day for r in landed.join(staged_days(requests), "business_day", "left_semi").collect()]
    files.remove_days(days)
    return sorted(days)


def landing_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed chunk file with its number of records and whether it was removed, after
    storing all landed records as files and cleaning up once."""
    lines = read_table(spark, base_dir, "landing_lines")
    files = LandedFiles(RunFolder(spark, new_work_dir(spark, "landing"), "files"))
    files.store(lines)
    clean_up(files, read_table(spark, base_dir, "run_requests"))
    left = files.read().select(*FILE_KEY).distinct().withColumn("_left", F.lit(True))
    return (
        lines.groupBy(*FILE_KEY)
        .agg(F.count(F.lit(1)).alias("records"))
        .join(left, FILE_KEY, "left")
        .select(*FILE_KEY, "records", F.col("_left").isNull().alias("removed"))
    )
