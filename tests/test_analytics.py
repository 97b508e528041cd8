"""Graph clusters against a brute-force union-find, and approximate measures against their
exact values within the stated error bounds."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from paymart.operators import mart
from paymart.operators.graph import connected_components
from paymart.plans import analytics, mart_reports
from paymart.sources.tables import read_table
from tests.compare import duck


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {x: find(x) for x in list(parent)}
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    return {x: (c, sizes[c]) for x, c in comp.items()}


def test_components_small_graph(spark):
    # A made-up graph: a chain, a triangle, a self-loop and a pair.
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (10, 11), (11, 12), (12, 10), (7, 7), (20, 21)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {3: 3, 4: 3, 5: 3, 9: 3, 10: 10, 11: 10, 12: 10, 7: 7, 20: 20, 21: 20}


def test_components_match_union_find(spark, sf_mid):
    tx = read_table(spark, sf_mid, "stg_transactions")
    edges = (
        mart.counted_rows(tx)
        .where((F.col("account_number_from") != analytics.AGGREGATOR_ACCOUNT) & (F.col("account_number_to") != analytics.AGGREGATOR_ACCOUNT))
        .select("account_number_from", "account_number_to")
        .distinct()
        .collect()
    )
    want = _union_find([(r[0], r[1]) for r in edges])
    got = {r.account_number: (r.component_id, r.component_size) for r in analytics.transfer_graph_components(spark, sf_mid).collect()}
    assert got == want


def test_approx_metrics_within_bounds(spark, sf_mid):
    exact = {(r.date_update, r.currency_from): r for r in mart_reports.global_metrics(spark, sf_mid).collect()}
    approx = {(r.date_update, r.currency_from): r for r in analytics.approx_global_metrics(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    within = 0
    for k, e in exact.items():
        a = approx[k]
        assert a.amount_total == e.amount_total
        errs = [abs(a.cnt_transactions - e.cnt_transactions) / e.cnt_transactions,
                abs(a.cnt_accounts_make_transactions - e.cnt_accounts_make_transactions) / e.cnt_accounts_make_transactions]
        assert max(errs) <= 0.15
        within += max(errs) <= 0.05
        ratio = e.cnt_transactions / e.cnt_accounts_make_transactions
        assert abs(float(a.avg_transactions_per_account) - ratio) <= 0.10 * ratio + 0.005
    assert within >= 0.95 * len(exact)


def test_heavy_hitters_bounds(spark, sf_mid):
    from paymart.sqltext import sql_text

    con = duck(sf_mid)
    exact = con.execute(
        f"SELECT business_day, account_number_from, COUNT(DISTINCT operation_id) FROM ({sql_text('mart_input_rows')}) GROUP BY ALL"
    ).fetchall()
    day_total = dict(con.execute(
        f"SELECT business_day, COUNT(DISTINCT operation_id) FROM ({sql_text('mart_input_rows')}) GROUP BY ALL"
    ).fetchall())
    got = {(r.business_day, r.account_number_from): r.est_operations for r in analytics.approx_top_senders(spark, sf_mid).collect()}
    for day, acct, n in exact:
        share = n / day_total[day]
        if share >= 0.01:
            assert (day, acct) in got
        if share < 0.005:
            assert (day, acct) not in got
        if (day, acct) in got:
            assert abs(got[(day, acct)] - n) <= 0.005 * day_total[day]
