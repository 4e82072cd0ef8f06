"""Benchmark leaks against a plain search, with shared openings, long documents and a benchmark too large to broadcast."""

from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))
from corpora import frame

from kpilake.llm import decontamination

WORDS = ["".join(random.Random(n).choices("abcdefghij", k=6)) for n in range(3000)]


@pytest.fixture
def shuffled(spark):
    """A session that broadcasts nothing."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold") if spark.conf.get(k, None)}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    for key, value in old.items():
        spark.conf.set(key, value)


def test_leaks_equal_a_plain_search(spark):
    """Items with some words replaced: a leak if half of an item is there in place, next to a window of unchanged words."""
    rng = random.Random(1)
    items = [rng.choices(WORDS, k=rng.randint(12, 24)) for _ in range(30)]
    docs = []
    for n in range(150):
        text = rng.choices(WORDS, k=60)
        if n % 2:
            item, share = rng.choice(items), rng.random()
            text[20:20] = [w if rng.random() > share * 0.8 else "changed" for w in item]
        docs.append(text)
    masks = [[i for i, bit in enumerate(seed) if bit == "1"] for seed in decontamination.SEEDS]
    want = set()
    for d, text in enumerate(docs):
        for k, item in enumerate(items):
            for start in range(-len(item), len(text)):
                same = {i for i, w in enumerate(item) if 0 <= start + i < len(text) and text[start + i] == w}
                hit = any(all(at + i in same for i in mask) for mask in masks for at in range(len(item) - 8))
                if hit and len(same) >= len(item) / 2:
                    want.add((d, k))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(frame(spark, [(d, " ".join(text), "s") for d, text in enumerate(docs)]), benchmark)
    assert len(want) > 20 and {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_shared_openings_are_no_leaks(spark):
    rng = random.Random(2)
    opening = " ".join(rng.choices(WORDS, k=13))
    items = [(n, f"{opening} " + " ".join(rng.choices(WORDS, k=12))) for n in range(2000)]
    docs = [(n, f"{opening} " + " ".join(rng.choices(WORDS, k=50)), "s") for n in range(300)]
    docs += [(1000 + n, f"so {items[n][1]} then", "s") for n in range(5)]
    benchmark = spark.createDataFrame([*items, (5000, items[0][1])], "item_id long, text string")
    found = decontamination.find_leaks(frame(spark, docs), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.overlap) for r in found) == [(1000, 0, 1.0), (1000, 5000, 1.0), *[(1000 + n, n, 1.0) for n in range(1, 5)]]


def test_long_document_without_broadcasts(shuffled):
    rng = random.Random(3)
    items = [(n, " ".join(rng.choices(WORDS, k=30))) for n in range(20)]
    words = rng.choices(WORDS, k=100_000)
    words[70_000:70_000] = items[3][1].split()
    benchmark = shuffled.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(frame(shuffled, [(1, " ".join(words), "s")]), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.position, r.n_same) for r in found] == [(1, 3, 70_000, 30)]
