"""Rejected rows by reason against a row-by-row count, and clean-up of landed files."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from paymart.operators.run_files import RunFolder
from paymart.plans import landing_care
from paymart.schemas import LANDING_LINES, RUN_REQUESTS
from paymart.session import new_work_dir
from paymart.sources import landing
from paymart.sources.landed_files import LandedFiles
from paymart.sources.tables import read_table
from tests.test_landing import _brute_force_parse

TEXT_LIMITS = {"operation_id": 60, "country": 30, "status": 30, "transaction_type": 30}
REQUIRED = {
    "transactions": {"operation_id", "status", "transaction_dt"},
    "currencies": {"date_update", "currency_code", "currency_code_with"},
}


def _first_fault(table, values):
    for name, _, _ in landing.LAYOUTS[table]:
        value = values[name]
        if value is None and name in REQUIRED[table]:
            return f"null {name}"
        if name in TEXT_LIMITS and value is not None and len(value) > TEXT_LIMITS[name]:
            return f"too long {name}"
        if name == "currency_with_div" and value is not None and not -99.9995 < value < 99.9995:
            return f"out of range {name}"
    return None


def test_rejects_match_a_count_row_by_row(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        want = Counter()
        for table, source, time in (
            ("transactions", "src_transactions", "transaction_dt"),
            ("currencies", "src_currencies", "date_update"),
        ):
            for r in read_table(spark, base, source).collect():
                fault = _first_fault(table, r)
                if r[time] is not None and fault:
                    want["replica", table, r[time].date(), fault] += 1
        for r in read_table(spark, base, "landing_lines").where("line_no > 1").collect():
            layout = landing.LAYOUTS[r.table_name]
            parsed = _brute_force_parse(r.line_text, layout)
            names = [name for name, _, _ in layout]
            fault = "malformed" if parsed is None else _first_fault(r.table_name, dict(zip(names, parsed)))
            if fault:
                want["files", r.table_name, r.business_day, fault] += 1
        got = {tuple(r)[:4]: r["rows"] for r in landing_care.quarantine_report(spark, base).collect()}
        assert got == dict(want), folder


def test_clean_up_keeps_what_a_retry_needs(spark):
    # Made-up records of three days, one with a line break and an awkward file name.
    days = [dt.date(2022, 10, d) for d in (1, 2, 3)]
    lines = [(i * 10 + n, "currencies", d, f"f {i}=/%.csv", n, f"a{n},\n\"b\"") for i, d in enumerate(days) for n in range(1, 4)]
    landed = spark.createDataFrame(lines, LANDING_LINES)
    at = [dt.datetime(2022, 10, 5, h) for h in range(3)]
    requests = [
        (1, "staging_load", dt.date(2022, 10, 2), at[0], "scheduled", 1, "failed"),
        (2, "staging_load", dt.date(2022, 10, 2), at[1], "retry", 2, "success"),
        (3, "staging_load", dt.date(2022, 10, 3), at[0], "scheduled", 1, "success"),
        (4, "staging_load", dt.date(2022, 10, 3), at[0], "manual", 1, "running"),
        (5, "mart_refresh", dt.date(2022, 10, 4), at[0], "scheduled", 1, "success"),
    ]
    runs = spark.createDataFrame(requests, RUN_REQUESTS)
    files = LandedFiles(RunFolder(spark, new_work_dir(spark, "t-landed"), "files"))
    files.store(landed)
    assert landing_care.clean_up(files, runs) == [days[0]]
    kept = sorted(tuple(r) for r in files.read().collect())
    assert kept == [line for line in lines if line[2] != days[0]]
    assert landing_care.clean_up(files, runs) == []
    assert sorted(tuple(r) for r in files.read().collect()) == kept


def test_clean_up_of_nothing(spark):
    files = LandedFiles(RunFolder(spark, new_work_dir(spark, "t-landed"), "files"))
    files.store(spark.createDataFrame([], LANDING_LINES))
    assert landing_care.clean_up(files, spark.createDataFrame([], RUN_REQUESTS)) == []
