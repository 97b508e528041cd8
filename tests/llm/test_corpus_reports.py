"""Filter audit, ranked search and SimHash groups against brute force. All texts are made up."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import duckdb
import pytest
import xxhash

from paymart.llm import filter_audit, search, simhash
from paymart.sqltext import sql_text
from tests.compare import canon_rows, spark_rows

DOCS = "doc_id long, text string, source string, score string, rank int, query long, mask int, part string, bits long"
LABELS = "doc_id long, quality int, toxic int, n int"
CHANCE = random.Random(11)
WORDS = ["".join(CHANCE.choices("abcdeé", k=CHANCE.randint(1, 4))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(CHANCE.choices(WORDS, k=n))


def documents(spark, rows):
    """Documents with further columns whose names clash with those the operators use."""
    return spark.createDataFrame([(i, t, s, "x", 1, 2, 3, "y", 4) for i, t, s in rows], DOCS)


LONG = prose(40_000)
COPIED = prose(60)
ROWS = [
    (1, None, "a"), (2, "", None), (3, " \n\t\x0b", ""), (4, "One two", "a"), (4, "One two", "a"), (5, "ONE two", "b"),
    (6, LONG, "a"), (7, LONG + " end", "a"), (9, COPIED, "b"), (10, COPIED, "b"), (11, COPIED.upper(), "b"),
    (12, COPIED + " #", "a"), (13, "a b c " * 30, "a"), (None, COPIED, "b"), (None, None, None),
]
ROWS += [(100 + i, prose(CHANCE.randint(1, 90)), CHANCE.choice("abc")) for i in range(120)]
ROWS += [(300 + i, ROWS[40 + i][1] + CHANCE.choice([" x", "", " a b c"]), "c") for i in range(60)]


def brute_audit(rows, labels):
    good = {i for i, q, _, _ in labels if q == 1}
    toxic = {i for i, _, t, _ in labels if t == 1}
    first = {}
    for i, t, _ in rows:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    failing = []
    for i, t, source in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {"A"} if len(words) < 50 else set()
        fails |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        fails |= {"C"} if 100 * len(re.findall("[A-Z]", t)) > 5 * len(t) else set()
        fails |= {"D"} if re.search(r"[#$%&*|]", t) else set()
        fails |= {"E"} if i is not None and first[t] < i else set()
        failing.append((source or "", fails, i in good, i in toxic))
    found, shapley = {}, Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for step, letter in enumerate(order, 1):
            before = set(order[: step - 1])
            for part in {f[0] for f in failing}:
                own = [f for f in failing if f[0] == part]
                removed = [f for f in own if letter in f[1] and not before & f[1]]
                shapley[part, letter] += len(removed)
                found[part, order, step] = (
                    sum(not (before | {letter}) & f[1] for f in own),
                    len(removed),
                    sum(letter in f[1] and bool(before & f[1]) for f in own),
                    sum(f[1] == {letter} for f in own),
                    sum(f[2] for f in removed),
                    sum(f[3] for f in removed),
                )
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def test_filter_audit_matches_a_count_by_order(spark):
    labels = [(i, i % 2, i % 3, 0) for i in range(1, 200)] + [(4, 1, 1, 0), (None, 1, 1, 0)]
    got = filter_audit.audit(documents(spark, ROWS), spark.createDataFrame(labels, LABELS)).collect()
    want = brute_audit(ROWS, [x for x in labels if x[0] is not None])
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filter_audit_matches_sql(spark, data_root, folder):
    base, con = os.path.join(data_root, folder), duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    want = con.execute(sql_text("filter_interactions")).fetchall()
    assert spark_rows(filter_audit.filter_interactions(spark, base)) == canon_rows(
        tuple(v if isinstance(v, str) else int(v) for v in r) for r in want
    )


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_search(rows, items, k):
    counted = [(i, Counter(terms(t))) for i, t, *_ in rows if i is not None]
    counted = [(i, c) for i, c in counted if c]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c in counted:
            m = 100 - 25 + (25 * sum(c.values()) * n) // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                for t in terms(text) if t in c
            )
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


ITEMS = [(i, prose(CHANCE.randint(1, 40))) for i in range(30)]
ITEMS += [(30, None), (31, "?!"), (32, COPIED), (33, "unheard-of"), (34, "One"), (34, "One"), (None, COPIED[:40])]


@pytest.mark.parametrize(("k", "block", "batch"), [(20, 1 << 20, 10_000), (3, 50, 7)])
def test_search_matches_brute_force(spark, monkeypatch, k, block, batch):
    """Also with many small blocks of queries and batches of documents."""
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(batch))
    try:
        items = spark.createDataFrame([(i, t, "z", 1) for i, t in ITEMS], "item_id long, text string, doc_id string, rank int")
        got = search.search(documents(spark, ROWS).coalesce(2), items, k).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted((tuple(r) for r in got), key=str) == brute_search(ROWS, ITEMS, k)


def test_search_stops_creating_accumulators(spark):
    """A query's common words don't open accumulators once rare ones have filled the list."""
    import numpy as np

    ids, weights = np.arange(10), np.array([5000, 10])
    # The first term is in documents 0 to 3, the second, worth very little, in all.
    places, starts = np.array([0, 1, 2, 3, *range(10)]), np.array([0, 4, 14])
    shares = np.full(14, 100)
    query = search.Query(0, np.array([1, 0]), np.array([1, 1]))
    found = search.rank_batch(query, weights, (places, shares, starts, np.array([100, 100])), ids, 3, 0)
    assert [x.tolist() for x in found] == [[0, 1, 2], [501_000] * 3]


def brute_simhash(rows):
    prints = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    nodes = {i: i for i, *_ in rows if i is not None}

    def least(i):
        while nodes[i] != i:
            i = nodes[i]
        return i

    known = [(i, p) for (i, *_), p in zip(rows, prints, strict=True) if i is not None]
    for (i, p), (j, q) in itertools.combinations(known, 2):
        if (p ^ q).bit_count() <= 2:
            a, b = least(i), least(j)
            nodes[max(a, b)] = min(a, b)
    return [(i, f"{p:016x}", None if i is None else least(i)) for (i, *_), p in zip(rows, prints, strict=True)]


def test_simhash_groups_match_brute_force(spark):
    rows = [*ROWS, (9, prose(70), "a"), (9, ROWS[50][1], "a")]
    got = [tuple(r) for r in simhash.near_duplicates(documents(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(brute_simhash(rows), key=str)


def test_fingerprints_within_two_bits_are_linked_and_no_others(spark):
    base = CHANCE.getrandbits(64)
    values = {base}
    for bits in range(1, 6):
        for _ in range(12):
            values.add(base ^ sum(1 << b for b in CHANCE.sample(range(64), bits)))
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    links = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "bits long"))
    groups = {v: v for v in signed}

    def least(v):
        while groups[v] != v:
            v = groups[v]
        return v

    found = [tuple(r) for r in links.collect()]
    assert all(((a ^ b) % 2**64).bit_count() <= 2 for a, b in found)
    for a, b in found:
        a, b = least(a), least(b)
        groups[max(a, b)] = min(a, b)
    for a, b in itertools.combinations(signed, 2):
        if ((a ^ b) % 2**64).bit_count() <= 2:
            assert least(a) == least(b)


def test_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], LABELS)
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert filter_audit.audit(none, labels).count() == 0
    assert search.search(none, items).count() == 0
    assert search.search(documents(spark, ROWS), items.limit(0)).count() == 0
    assert simhash.near_duplicates(none).count() == 0
