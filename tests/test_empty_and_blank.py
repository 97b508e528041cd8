"""Ranges without source rows, and landed records without content."""

from __future__ import annotations

from paymart.plans import jobs
from paymart.schemas import LANDING_LINES
from paymart.sources.landing import parsed_rows, rejected_records


def test_staging_a_range_without_source_rows_changes_nothing(spark, sf_small):
    for job, table in ((jobs.stage_currencies, "stg_currencies"), (jobs.stage_transactions, "stg_transactions")):
        staged = job(spark, sf_small, first="2024-01-01", last="2024-01-02")
        assert staged.count() == spark.read.parquet(f"{sf_small}/{table}.parquet").count()


def test_blank_records_and_trailing_line_breaks_are_rejected(spark):
    # Made-up records.
    texts = ["header", "", '2025-10-06 10:00:00,420,"430\n",1.5', "2025-10-06 10:00:00,420,430,1.5"]
    rows = [{"table_name": "currencies", "source_file": "f", "line_no": n, "line_text": t} for n, t in enumerate(texts, 1)]
    lines = spark.createDataFrame([{f: r.get(f) for f in LANDING_LINES.fieldNames()} for r in rows], LANDING_LINES)
    assert [r["line_no"] for r in parsed_rows(lines, "currencies").collect()] == [4]
    assert {r["line_no"] for r in rejected_records(lines, ("currencies",)).collect()} == {2, 3}
