"""Operators on documents, against brute force and on odd rows. All texts are made up."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter
from collections.abc import Callable

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paymart.llm import (
    decontaminate,
    licenses,
    near_duplicates,
    ngram_quality,
    packing,
    quality_rules,
    token_counts,
    toxicity,
)
from paymart.llm.tokens import default_vocabulary
from paymart.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, score string, words int, component long"
CHANCE = random.Random(5)
VOCABULARY = ["".join(CHANCE.choices("aeioulnrst", k=CHANCE.randint(2, 8))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(CHANCE.choices(VOCABULARY, k=n))


def table(spark, texts: list[tuple[int | None, str | None]]):
    """Documents with further columns whose names clash with those the operators use."""
    return spark.createDataFrame([(i, t, "en" if i else None, "x", 1, 2) for i, t in texts], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, prose(60)), (5, "é" * 3), (6, prose(20_000))]

OPERATORS = {
    "quality_rules": lambda docs, labels: quality_rules.judge(docs),
    "near_duplicates": lambda docs, labels: near_duplicates.near_duplicates(docs),
    "perplexity": ngram_quality.judge,
    "toxicity": toxicity.judge,
    "licenses": lambda docs, labels: licenses.scan(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_give_one_row_each(spark, name):
    labels = spark.createDataFrame([(4, 1, 0), (6, 1, 1), (6, 1, 0), (None, 0, 1)], "doc_id long, quality int, toxic int")
    rows = OPERATORS[name](table(spark, ODD), labels).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(i) for i, _ in ODD)
    assert OPERATORS[name](table(spark, []), labels.limit(0)).count() == 0


def changed(text: str, *places: int) -> str:
    words = text.split(" ")
    for place in places:
        words[place] = "changed"
    return " ".join(words)


def test_near_duplicates_link_chains_and_copies(spark):
    text = prose(200)
    near = changed(text, 50, 51, 52, 120)
    further = changed(near, 10, 11, 90, 170)
    docs = [(9, text), (3, near), (12, further), (20, text.upper()), (21, prose(200)), (22, text[: len(text) // 2])]
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(table(spark, docs)).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == {9: 3, 3: 3, 12: 3, 20: 3, 21: 21, 22: 22}
    assert [i for i, r in found.items() if r["kept"]] == [i for i in found if i in (3, 21, 22)]
    assert found[9]["n_shingles"] == 196


def test_large_near_group_is_linked_as_brute_force_links_it(spark):
    text = prose(80)
    docs = [(i, changed(text, *CHANCE.sample(range(80), CHANCE.randint(0, 3)))) for i in range(150)]
    sets = [{tuple(t.split()[k : k + 5]) for k in range(76)} for _, t in docs]
    group = list(range(150))
    for a in range(150):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = near_duplicates.near_duplicates(table(spark, docs)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))


def test_pairs_alone_in_a_band_are_compared_whatever_other_leaders_there_are(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEADERS", 0)
    texts = [prose(200) for _ in range(6)]
    docs = [(i, text) for i, text in enumerate(texts)] + [(10 + i, changed(text, 50, 120)) for i, text in enumerate(texts[:4])]
    found = near_duplicates.near_duplicates(table(spark, docs)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i % 10 for i, _ in docs}


def test_passages_are_found_despite_replaced_words(spark):
    items = [(1, prose(30)), (2, prose(14)), (3, "too short to tell"), (4, None)]
    docs = [
        (1, f"{prose(50)} {items[0][1]} {prose(50)}"),
        (2, f"{prose(9)} {changed(items[0][1], 4, 15, 25)}"),
        (3, items[1][1].upper()),
        (4, prose(500)),
        (5, "too short to tell"),
        (None, items[0][1]),
        (6, None),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.overlaps(table(spark, docs), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 1), (3, 2), (None, 1)}
    assert next((r["first_word"], r["last_word"]) for r in found if r["doc_id"] == 1) == (50, 79)
    blocks = decontaminate.overlaps(table(spark, docs), benchmark, block_words=20).collect()
    assert sorted(map(str, blocks)) == sorted(map(str, found))
    clean = decontaminate.clean_documents(table(spark, docs), benchmark).collect()
    assert {r["doc_id"] for r in clean} == {4, 5, 6}
    assert decontaminate.overlaps(table(spark, docs), benchmark.limit(0)).count() == 0


def test_quality_measures_match_a_plain_count(spark):
    docs = [(1, "a b c a b c a b"), (2, "x y\nx y\n\n \nz #$"), (3, prose(300) + " " + "again and again " * 5)]
    for row in quality_rules.judge(table(spark, docs)).collect():
        text = dict(docs)[row["doc_id"]]
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == len("".join(words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(covered)


def test_rule_order_does_not_change_the_verdict(spark):
    docs = table(spark, [(i, prose(60) + " #" * i) for i in range(0, 40, 4)])
    rules = quality_rules.default_rules()
    kept = [sorted(quality_rules.judge(docs, order).where("kept").select("doc_id").collect()) for order in (rules, rules[::-1])]
    assert kept[0] == kept[1] and 0 < len(kept[0]) < 10


def test_toxic_words_are_learnt_and_found_in_held_out_texts(spark):
    rows = [(i, prose(80) + (" grobnik you plugsam" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    found = toxicity.judge(table(spark, [(i, t) for i, t, _ in rows]), labels).where("held_out").collect()
    assert len(found) == sum(zlib.crc32(str(i).encode()) % 3 == 1 for i in range(600))
    wrong = sum(r["predicted"] != int(r["doc_id"] % 4 == 0) for r in found)
    assert wrong <= len(found) // 50
    assert all(0 <= r["score"] <= 1 for r in found)


def test_noise_has_a_high_perplexity_and_trusted_text_is_kept(spark):
    docs = [(i, prose(150)) for i in range(100)] + [(200 + i, " ".join(f"{w.upper()}##|" for w in prose(80).split())) for i in range(5)]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 100, 2)], "doc_id long, quality int")
    found = ngram_quality.judge(table(spark, docs), labels).collect()
    assert {r["doc_id"] for r in found if not r["kept"]} == {200, 201, 202, 203, 204}


def kneser_ney(texts: list[str]) -> Callable[[str, str], float]:
    """The probability of a character after others, straight from the definition."""
    counts = {ngram_quality.ORDER: Counter()}
    for text in texts:
        padded = " " * (ngram_quality.ORDER - 1) + text
        counts[ngram_quality.ORDER].update(padded[i : i + ngram_quality.ORDER] for i in range(len(text)))
    for n in range(ngram_quality.ORDER - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    discounts = {}
    for n, grams in counts.items():
        n1, n2, n3, n4 = (sum(c == k for c in grams.values()) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 * n2 * n3 * n4 else None
        raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3] if y else [0.5, 0.75, 0.9]
        discounts[n] = [0, *(min(k, max(0.1, d)) for k, d in enumerate(raw, 1))]

    def probability(context: str, char: str) -> float:
        n = len(context) + 1
        lower = probability(context[1:], char) if context else 1 / ngram_quality.CHARACTERS
        after = {gram: c for gram, c in counts[n].items() if gram[:-1] == context}
        if not after:
            return lower
        own = after.get(context + char, 0)
        spared = sum(discounts[n][min(c, 3)] for c in after.values())
        return (own - discounts[n][min(own, 3)] + spared * lower) / sum(after.values())

    return probability


@pytest.mark.parametrize("shard_rows", [ngram_quality.SHARD_ROWS, 400])
def test_log_probabilities_follow_the_definition(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(ngram_quality, "SHARD_ROWS", shard_rows)
    trusted, others = [prose(60), prose(30), "a"], ["", "é", "the stone XY", prose(12)]
    model, _ = ngram_quality.train(table(spark, list(enumerate(trusted))))
    found = ngram_quality.log_probabilities(table(spark, list(enumerate(trusted + others))), model).collect()
    probability = kneser_ney(trusted)
    for row in found:
        padded = " " * (ngram_quality.ORDER - 1) + (trusted + others)[row["doc_id"]]
        pairs = [(padded[i : i + ngram_quality.ORDER - 1], padded[i + ngram_quality.ORDER - 1]) for i in range(row["characters"])]
        assert row["total"] == pytest.approx(sum(math.log(probability(*pair)) for pair in pairs), rel=1e-4, abs=1e-3)


def test_pieces_and_counts_have_the_tokenizers_ids(spark):
    docs = [*ODD, (7, "two  spaces\n\n \nand <|endoftext|> 12,5 l'été \u00a0 \u00a0x \u00a0"), (8, prose(4000))]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = sorted(
        (str(i), start, min(length, size - start), np.array(ids[start : start + length], "<u4").tobytes())
        for i, text in docs
        for ids in [tokenizer.encode(text or "", add_special_tokens=False).ids + [0]]
        for size in [len(ids)]
        for first in [size % 2048 or 2048]
        for start, length in [(0, first), *((s, 2048) for s in range(first, size, 2048))]
    )
    packed = packing.pack(table(spark, docs), default_vocabulary()).collect()
    assert sorted((str(r["doc_id"]), r["start"], r["length"], bytes(r["ids"])) for r in packed) == expected
    ends = Counter()
    for row in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert len(ends) == -(-sum(ends.values()) // 2048)
    assert packing.pack(table(spark, []), default_vocabulary()).count() == 0
    written = token_counts.write_token_files(table(spark, docs), new_work_dir(spark, "tokens"), default_vocabulary())
    counted = written.join(token_counts.count_tokens(written), ["file", "place"]).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"))
    totals = Counter()
    for i, text in docs:
        totals[i] += len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    assert {r["doc_id"]: r["n"] for r in counted.collect()} == totals


def test_stored_documents_are_packed_with_checksums_of_their_ids(spark, tmp_path):
    table(spark, ODD).write.parquet(str(tmp_path / "documents.parquet"))
    ids = packing.pack(table(spark, ODD), default_vocabulary()).collect()
    found = packing.packed_documents(spark, str(tmp_path)).collect()
    expected = [(str(r["doc_id"]), r["piece"], zlib.crc32(r["ids"])) for r in ids]
    assert sorted((str(r["doc_id"]), r["piece"], r["ids_crc32"]) for r in found) == sorted(expected)


def test_documents_across_block_borders_are_counted_whole(spark, monkeypatch, tmp_path):
    ids = np.array([1, 2, 9, 9, 3, 4, 5, 6, 7, 8, 1, 9, 2, 2], "<u2")
    (tmp_path / "flat.bin").write_bytes(ids.tobytes())
    files = spark.createDataFrame([(str(tmp_path / "flat.bin"),)], "file string")
    found = token_counts.count_tokens(files, separator=9).orderBy("place").collect()
    assert [(r["start"], r["n_tokens"]) for r in found] == [(0, 2), (3, 0), (4, 7), (12, 2)]


def test_licence_phrases_and_notices(spark):
    notice = licenses.NOTICES[0][1]
    docs = [(1, "Released under the MIT License; CC-BY-NC, and under the MIT license."), (2, f"{prose(40)} {notice.title()}"), (3, "the mit")]
    found = {r["doc_id"]: r for r in licenses.scan(table(spark, docs)).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (3, 1, 9)
    assert found[1]["base_labels"] == found[1]["labels"] == "cc-by-nc,mit"
    assert (found[2]["base_labels"], found[2]["labels"]) == ("", "mit-text")
    assert found[3]["score"] == 0


def test_every_notice_of_a_file_with_many_is_found(spark):
    groups = [(i, group) for i, group in enumerate([*itertools.combinations(licenses.NOTICES, 3), licenses.NOTICES])]
    docs = [(i, f" {prose(20)} ".join(text for _, text, _ in group)) for i, group in groups]
    rare = " ".join(sorted({w for _, text, _ in licenses.NOTICES for w in text.split()}))
    docs += [(100 + i, f"{rare} {prose(50)} {text}") for i, (_, text, _) in enumerate(licenses.NOTICES)]
    found = {r["doc_id"]: set(r["labels"].split(",")) for r in licenses.scan(table(spark, docs)).collect()}
    for i, group in groups:
        assert {label for label, *_ in group} <= found[i]
    for i, (label, *_) in enumerate(licenses.NOTICES):
        assert label in found[100 + i]


def test_packing_searches_and_merges_what_shards_leave_over(spark, monkeypatch):
    """Crossovers run on every shard, and shards don't each leave a part-filled sequence."""
    lengths, mother, father = [1500, 1400, 600, 500, 48], [[0, 4], [1], [2, 3]], [[0, 3, 4], [1, 2]]
    child = packing._crossed(mother, father, lengths, random.Random(1))
    assert sorted(i for items in child for i in items) == list(range(5))
    crossed = []
    monkeypatch.setattr(packing, "_crossed", lambda *a, f=packing._crossed: crossed.append(1) or f(*a))
    packing.evolve([100] * 50, [], 1)
    assert crossed
    monkeypatch.setattr(packing, "SHARD_PIECES", 40)
    docs = [(i, prose(CHANCE.randint(1, 300))) for i in range(200)]
    packed = packing.pack(table(spark, docs), default_vocabulary()).collect()
    fill, ends = Counter(), Counter()
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
        fill[r["doc_id"]] += 1
    assert len(fill) == 200 and max(ends.values()) <= 2048
    assert len(ends) <= -(-sum(ends.values()) // 2048) + 1


def test_documents_without_id_are_cleaned_by_their_own_text(spark):
    item = prose(40)
    docs = [(1, prose(50)), (2, f"{prose(20)} {item} {prose(20)}"), (None, prose(50)), (None, f"{prose(9)} {item}"), (None, None)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    clash = table(spark, docs).withColumnRenamed("score", "leaked_id").withColumnRenamed("words", "_text")
    kept = decontaminate.clean_documents(clash, benchmark)
    assert kept.columns == clash.columns
    assert sorted((r["doc_id"], r["text"]) == docs[0] or r["doc_id"] is None for r in kept.collect()) == [True] * 3
    assert item not in " ".join(r["text"] or "" for r in kept.collect())


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    text = prose(200)
    docs = [(3, text), (3, text), (5, f"{text} end"), (7, prose(99)), (7, prose(99)), (9, ""), (None, text), (None, text)]
    kept = near_duplicates.drop_near_duplicates(table(spark, docs)).collect()
    assert sorted(str(r["doc_id"]) for r in kept) == ["3", "7", "9", "None", "None"]


def test_rules_that_reject_much_for_little_come_first(spark):
    docs = spark.createDataFrame([(i, "Some plain words in a row. " * 20) for i in range(200)], "doc_id long, text string")
    slow = quality_rules.Rule("slow", F.regexp_count("text", F.lit("(a|b|c|d|e)+x")) > 0)
    quick = quality_rules.Rule("quick", F.col("n_words") > 5)
    ordered = quality_rules.order_rules(quality_rules.with_text_measures(docs), [slow, quick])
    assert [rule.name for rule in ordered] == ["quick", "slow"]


def test_finding_near_duplicates_broadcasts_no_table(spark, monkeypatch, capsys):
    text = prose(200)
    docs = table(spark, [(i, changed(text, i, 3 * i)) for i in range(9)] + [(10 + i, prose(99)) for i in range(9)])
    write = type(docs).checkpoint

    def write_and_explain(self, *args):
        written = write(self, *args)
        self.explain()
        return written

    monkeypatch.setattr(type(docs), "checkpoint", write_and_explain)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert {r["doc_id"] for r in kept.collect()} == {0, *range(10, 19)}
    kept.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans
    assert "Broadcast" not in plans
