"""Parsing landed CSV records: quoting, field counts and strict typing."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from paymart.plans import file_jobs
from paymart.schemas import LANDING_LINES
from paymart.sources import csv_files, landing
from paymart.sources.tables import read_table

TS = "2025-10-06 10:00:00.123000"


def _lines(spark, table, records):
    header = "h" if table == "transactions" else "date_update,currency_code,currency_code_with,currency_with_div"
    rows = [(0, table, dt.date(2025, 10, 6), "f.csv", 1, header)]
    rows += [(i, table, dt.date(2025, 10, 6), "f.csv", i + 1, r) for i, r in enumerate(records, start=1)]
    return spark.createDataFrame(rows, LANDING_LINES)


def test_transaction_records(spark):
    # Records made up for this test.
    records = [
        f'a,1,2,420,"x,""y""",done,sbp_incoming,5,{TS}',  # quoted comma and doubled quotes
        f",1,2,420,,done,sbp_incoming,5,{TS}",  # empty fields are NULL
        f"b,1,2,420,x,done,sbp_incoming,n/a,{TS}",  # amount is not a number
        f"c,1,2,420,x,done,sbp_incoming,5",  # one field too few
        f"d,1,2,420,x,done,sbp_incoming,5,{TS},extra",  # one field too many
        f'"e\nf", 7,2,420, lumeria ,done,sbp_incoming,-5,2025-10-06 10:00:00',  # a space before a number
        f"g,1,2,420,x,done,sbp_incoming,5,2025-10-06 10:00",  # timestamp without seconds
        f"h,99999999999999999999,2,420,x,done,sbp_incoming,5,{TS}",  # beyond 64 bits
    ]
    lines = _lines(spark, "transactions", records)
    parsed = {r.line_no: r for r in landing.parsed_rows(lines, "transactions").collect()}
    rejected = {r.line_no for r in landing.rejected_records(lines, ("transactions",)).collect()}
    assert sorted(parsed) == [2, 3]
    assert rejected == {4, 5, 6, 7, 8, 9}
    assert parsed[2].country == 'x,"y"' and parsed[2].transaction_dt == dt.datetime(2025, 10, 6, 10, 0, 0, 123000)
    assert parsed[3].operation_id is None and parsed[3].country is None


def test_rate_records(spark):
    records = [
        f"{TS},410,420,0.010766",
        f'{TS},410,490,"1,05"',  # comma as decimal separator
        f"{TS},410,430,1.0000001",  # seven decimals
        f"{TS},410,430,",  # NULL rate parses
        f"{TS},410,430,1234567.5",  # does not fit decimal(12,6)
    ]
    lines = _lines(spark, "currencies", records)
    parsed = {r.line_no: r.currency_with_div for r in landing.parsed_rows(lines, "currencies").collect()}
    assert parsed == {2: Decimal("0.010766"), 5: None}


def test_parsed_plus_rejected_equals_data_records(spark, sf_mid):
    lines = read_table(spark, sf_mid, "landing_lines")
    data = lines.where("line_no > 1")
    for table in ("transactions", "currencies"):
        n = data.where(F.col("table_name") == table).count()
        p = landing.parsed_rows(lines, table).count()
        r = landing.rejected_records(lines, (table,)).count()
        assert p + r == n
    report = file_jobs.load_report(spark, sf_mid).collect()
    assert all(r.parsed + r.rejected == r.data_records for r in report)


def test_csv_chunks_have_headers_and_bounded_rows(spark, tmp_path):
    df = spark.range(2500).selectExpr("CAST(id AS STRING) AS operation_id", "CAST(id AS BIGINT) AS amount")
    path = str(tmp_path / "chunks")
    assert csv_files.write_chunks(df, path, max_rows=1000)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    total = 0
    for f in files:
        with open(os.path.join(path, f), encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "operation_id,amount"
        assert len(lines) - 1 <= 1000
        total += len(lines) - 1
    assert total == 2500
    assert not csv_files.write_chunks(df.limit(0), str(tmp_path / "empty"))
    assert not os.path.exists(str(tmp_path / "empty"))


def test_load_chunk_files_round_trip_and_rejects(spark, sf_mid, tmp_path):
    from paymart.sources import extract

    src = read_table(spark, sf_mid, "src_transactions")
    day = extract.extract_transactions_day(src, "2025-10-08")
    path = str(tmp_path / "chunks")
    csv_files.write_chunks(day, path)
    # A made-up malformed file next to the good ones: a bad amount and a short record.
    with open(os.path.join(path, "part-bad.csv"), "w", encoding="utf-8") as fh:
        fh.write("operation_id,account_number_from,account_number_to,currency_code,country,status,transaction_type,amount,transaction_dt\n")
        fh.write("z1,1,2,420,x,done,sbp_incoming,n/a,2025-10-08 10:00:00\n")
        fh.write("z2,1,2,420,x,done\n")
    loaded = csv_files.load_chunks(spark, path, "transactions")
    out = str(tmp_path / "loaded")
    loaded.write.parquet(out)
    loaded = spark.read.parquet(out)
    good = loaded.where("parse_reason IS NULL").drop("source_file", "raw_record", "parse_reason")
    assert good.exceptAll(day).count() == 0 and day.exceptAll(good).count() == 0
    bad = sorted(r.raw_record.split(",")[0] for r in loaded.where("parse_reason IS NOT NULL").collect())
    assert bad == ["z1", "z2"]


def test_csv_chunks_keep_text_exactly(spark, tmp_path):
    import random

    from paymart.schemas import STG_TRANSACTIONS

    rng = random.Random(5)
    alphabet = list('ab ,"\n\r\t;éåßø€漢') + ["\\", "'"]
    tricky = ['x,"y"', ' lead', 'trail ', '"', '""', 'a\nb', 'a\r\nb', 'é ø ß', ',', ' , ', '\\"', "end\\"]
    texts = tricky + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12))) for _ in range(300)]
    ts = dt.datetime(2025, 10, 8, 1, 2, 3, 456789)
    rows = [(f"op{i}", i, None, 420, t, "done", t[::-1], -i, ts) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, STG_TRANSACTIONS)
    path = str(tmp_path / "tricky")
    csv_files.write_chunks(df.repartition(3), path, max_rows=100)
    back = csv_files.read_chunks(spark, path, STG_TRANSACTIONS)
    got = {r.operation_id: r for r in back.collect()}
    assert len(got) == len(rows)
    for op, i, _, cur, country, status, ttype, amount, t in rows:
        r = got[op]
        assert (r.account_number_from, r.account_number_to, r.currency_code, r.amount, r.transaction_dt) == (i, None, cur, amount, t)
        assert r.country == country and r.transaction_type == ttype, (repr(country), repr(r.country))


def test_landed_records_written_by_a_csv_writer_parse_back(spark):
    import csv
    import io
    import random

    rng = random.Random(9)
    alphabet = list('ab ,"\n;éø€') + ["'"]
    rows, records = [], []
    for i in range(200):
        country = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 10)))
        row = [f"op{i}", str(i), "", "420", country, "done", "sbp_incoming", str(-i), "2025-10-06 10:00:00.5"]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(row)
        records.append(buf.getvalue())
        rows.append((f"op{i}", country))
    lines = _lines(spark, "transactions", records)
    parsed = {r.operation_id: r for r in landing.parsed_rows(lines, "transactions").collect()}
    assert len(parsed) == len(rows)
    for op, country in rows:
        assert parsed[op].country == country
        assert parsed[op].account_number_to is None
        assert parsed[op].transaction_dt == dt.datetime(2025, 10, 6, 10, 0, 0, 500000)


def _brute_force_parse(text, layout):
    """Independent parse of one record with Python's csv module and the same field rules."""
    import csv
    import io
    import re
    from decimal import Decimal, InvalidOperation

    records = list(csv.reader(io.StringIO(text, newline="")))
    if len(records) != 1 or len(records[0]) != len(layout):
        return None
    out = []
    for raw, (name, kind, _) in zip(records[0], layout):
        if raw == "":
            out.append(None)
            continue
        if kind == "text":
            out.append(raw)
        elif kind == "whole":
            if not re.fullmatch(r"[+-]?[0-9]+", raw) or not -(2**63) <= int(raw) < 2**63:
                return None
            out.append(int(raw))
        elif kind == "timestamp":
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", raw):
                return None
            try:
                out.append(dt.datetime.fromisoformat(raw))
            except ValueError:
                return None
        else:
            if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,6})?", raw):
                return None
            try:
                d = Decimal(raw)
            except InvalidOperation:
                return None
            if abs(d) >= Decimal(10) ** 6:
                return None
            out.append(d)
    return tuple(out)


def test_parser_matches_a_brute_force_parse(spark, data_root):
    for folder in ("sf0.01", "odd"):
        lines = read_table(spark, os.path.join(data_root, folder), "landing_lines")
        records = lines.where("line_no > 1").collect()
        for table, layout in landing.LAYOUTS.items():
            names = [n for n, _, _ in layout]
            want = {}
            for r in records:
                if r.table_name == table:
                    parsed = _brute_force_parse(r.line_text, layout)
                    if parsed is not None:
                        want[(r.source_file, r.line_no)] = parsed
            got = {(r.source_file, r.line_no): tuple(r[n] for n in names) for r in landing.parsed_rows(lines, table).collect()}
            assert got.keys() == want.keys(), (folder, table, sorted(got.keys() ^ want.keys())[:5])
            for k, v in want.items():
                assert got[k] == v, (folder, table, k, got[k], v)


def test_staging_from_files_matches_upsert_of_parsed_records(spark, sf_mid):
    import pandas as pd

    from paymart.plans import file_jobs
    from tests.compare import assert_same, duck

    layout = landing.LAYOUTS["transactions"]
    names = [n for n, _, _ in layout]
    lines = read_table(spark, sf_mid, "landing_lines").where("table_name = 'transactions' AND line_no > 1").collect()
    parsed = [p for p in (_brute_force_parse(r.line_text, layout) for r in lines) if p is not None]
    con = duck(sf_mid)
    frame = pd.DataFrame(parsed, columns=names).astype({c: "Int64" for c in ("account_number_from", "account_number_to", "currency_code", "amount")})
    con.register("parsed_frame", frame)
    con.execute("CREATE TABLE parsed AS SELECT * FROM parsed_frame")
    sql = """
    WITH conformed AS (
        SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
               transaction_type, amount,
               date_trunc('second', CAST(transaction_dt AS TIMESTAMP) + INTERVAL 500 MILLISECONDS) AS transaction_dt
        FROM parsed
        WHERE operation_id IS NOT NULL AND length(operation_id) <= 60 AND transaction_dt IS NOT NULL
          AND (country IS NULL OR length(country) <= 30) AND (status IS NULL OR length(status) <= 30)
          AND (transaction_type IS NULL OR length(transaction_type) <= 30)
    ),
    batch AS (SELECT DISTINCT * FROM conformed),
    merged AS (
        SELECT * FROM stg_transactions t
        WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.operation_id = t.operation_id
            AND b.account_number_from = t.account_number_from AND b.account_number_to = t.account_number_to
            AND b.transaction_dt = t.transaction_dt)
        UNION ALL SELECT * FROM batch
    ),
    fail AS (
        SELECT 1 FROM merged GROUP BY operation_id, transaction_dt, status HAVING COUNT(*) > 1
        UNION ALL SELECT 1 FROM merged WHERE status IS NULL
    )
    SELECT * FROM merged WHERE NOT EXISTS (SELECT 1 FROM fail)
    UNION ALL SELECT * FROM stg_transactions WHERE EXISTS (SELECT 1 FROM fail)
    """
    assert_same(file_jobs.stage_transactions_from_files(spark, sf_mid), con, sql)


def test_load_report_matches_brute_force(spark, data_root):
    from collections import defaultdict

    from paymart.plans import file_jobs

    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        lines = read_table(spark, base, "landing_lines").collect()
        files, records, parsed, distinct = defaultdict(set), defaultdict(int), defaultdict(int), defaultdict(set)
        for r in lines:
            key = (r.table_name, r.business_day)
            files[key].add(r.source_file)
            if r.line_no > 1:
                records[key] += 1
                p = _brute_force_parse(r.line_text, landing.LAYOUTS[r.table_name])
                if p is not None:
                    parsed[key] += 1
                    distinct[key].add(p)
        want = {k: (len(files[k]), records[k], parsed[k], records[k] - parsed[k], parsed[k] - len(distinct[k])) for k in files}
        got = {(r.table_name, r.business_day): (r.files, r.data_records, r.parsed, r.rejected, r.duplicate_rows)
               for r in file_jobs.load_report(spark, base).collect()}
        assert got == want, folder
