"""Licence notices in documents, by a positional index of rare licence words.

An index lists where each word stands in a set of licence notices. In a document only the
licence words that few notices have are looked up; each pairs its place in the document with
its places in the notices, and a notice is likely where many of them agree on the distance
between the two. It is reported when its mandatory phrases then stand near there.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm import shingles
from paymart.sources.tables import table_path

# Phrases that name a licence wherever their words stand in a row, with the label they give.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Licence notices: label, the notice's wording, and phrases it must contain.
NOTICES = (
    (
        "mit-text",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    (
        "apache-2-notice",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
        "the license you may obtain a copy of the license at http www apache org licenses license 2 0",
        ("apache license version 2 0", "except in compliance with the license"),
    ),
    (
        "bsd-text",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met redistributions of source code must retain the above copyright notice this list of "
        "conditions and the following disclaimer",
        ("redistribution and use in source and binary forms",),
    ),
    (
        "isc-text",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
        ("for any purpose with or without fee is hereby granted",),
    ),
    (
        "gpl-notice",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation either version 3 of the license or at your option any later "
        "version",
        ("gnu general public license", "free software foundation"),
    ),
    (
        "mpl-2-notice",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
        "distributed with this file you can obtain one at http mozilla org mpl 2 0",
        ("mozilla public license",),
    ),
    (
        "cc-notice",
        "this work is licensed under a creative commons attribution 4 0 international license to view a copy of this "
        "license visit http creativecommons org licenses by 4 0",
        ("licensed under a creative commons attribution",),
    ),
)

# Words of five letters or more that stand in at most this many notices are rare.
RARE_IN = 2
RARE_LETTERS = 5
# Distinct rare words that must agree on a notice's place, within some words.
MIN_AGREEING = 4
DRIFT = 8

_WORD_BYTES = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    begin, end, _ = shingles.word_spans(_WORD_BYTES[data], np.array([0, len(data)]))
    return shingles.word_hashes(data, begin, end)


class Index:
    """Positions of the words of all notices, and what is rare among them."""

    def __init__(self) -> None:
        self.phrases = {label: _hashes(phrase) for phrase, label in PHRASES.items()}
        self.words = [_hashes(text) for _, text, _ in NOTICES]
        self.required = [[_hashes(phrase) for phrase in phrases] for _, _, phrases in NOTICES]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for notice, words in enumerate(self.words):
            for at, word in enumerate(words.tolist()):
                self.places[word].append((notice, at))
        self.idf = {w: log(len(NOTICES) / len({n for n, _ in places})) for w, places in self.places.items()}
        long_words = {w for _, text, _ in NOTICES for w in text.split() if len(w) >= RARE_LETTERS}
        rare = [w for w in _hashes(" ".join(long_words)).tolist() if self.idf[w] >= log(len(NOTICES) / RARE_IN)]
        self.rare = np.sort(np.array(rare, np.uint64))


@cache
def _index() -> Index:
    return Index()


def _phrase_starts(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand in a row."""
    n = len(words) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    starts = np.flatnonzero(words[:n] == phrase[0])
    for k in range(1, len(phrase)):
        starts = starts[words[starts + k] == phrase[k]]
    return starts


def _notices(words: np.ndarray, rare_at: np.ndarray) -> Iterator[tuple[str, float]]:
    """Labels of the notices in a document, with the share of their words found there."""
    index = _index()
    votes: dict[tuple[int, int], set[int]] = defaultdict(set)
    for at, word in zip(rare_at.tolist(), words[rare_at].tolist(), strict=True):
        for notice, place in index.places[word]:
            spot = (at - place) // DRIFT
            votes[notice, spot].add(word)
            votes[notice, spot + 1].add(word)
    best: dict[int, float] = {}
    for (notice, spot), agreeing in votes.items():
        if len(agreeing) < MIN_AGREEING:
            continue
        own = index.words[notice]
        near = words[max(0, (spot - 2) * DRIFT) : (spot + 2) * DRIFT + len(own)]
        if all(len(_phrase_starts(near, phrase)) for phrase in index.required[notice]):
            both = sum((Counter(own.tolist()) & Counter(near.tolist())).values())
            best[notice] = max(best.get(notice, 0.0), both / len(own))
    for notice, share in best.items():
        yield NOTICES[notice][0], share


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = _index()
    for batch in batches:
        for first, end, data, starts in shingles.slices(batch["text"]):
            data = _LOWER[data]
            begin, stop, offsets = shingles.word_spans(_WORD_BYTES[data], starts)
            words = shingles.word_hashes(data, begin, stop)
            spots = np.minimum(np.searchsorted(index.rare, words), len(index.rare) - 1)
            rare = np.flatnonzero(index.rare[spots] == words)
            rare_from = np.searchsorted(rare, offsets)
            phrases = {label: _phrase_starts(words, phrase) for label, phrase in index.phrases.items()}
            rows = []
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                base = {
                    label: [s - a for s in at[np.searchsorted(at, a) : np.searchsorted(at, b)] if s + len(index.phrases[label]) <= b]
                    for label, at in phrases.items()
                }
                places = [int(s) for at in base.values() for s in at]
                labels = sorted(label for label, at in base.items() if at)
                own = rare[rare_from[i] : rare_from[i + 1]] - a
                notices = dict(_notices(words[a:b], own)) if len(own) >= MIN_AGREEING else {}
                score = 1.0 if labels else max(notices.values(), default=0.0)
                rows.append(
                    (
                        int(b - a),
                        len(places),
                        min(places, default=None),
                        max(places, default=None),
                        ",".join(labels),
                        ",".join(sorted({*labels, *notices})),
                        score,
                    )
                )
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, end - first), *columns], names)


def scan(docs: DataFrame) -> DataFrame:
    """Licences named in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``n_words``, ``n_base`` (places of the phrases that name a licence), ``first_word``
    and ``last_word`` (their smallest and largest start; null without any), ``base_labels`` (the
    licences they name), ``labels`` (those and the notices found) and ``score``: 1 with a phrase,
    else the largest share of a notice's words. Null texts count as empty, repeated rows are
    scanned alike, null ids are carried along, and other columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        _scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named in every stored document."""
    return scan(spark.read.parquet(table_path(base_dir, "documents")))
