"""The stages of the corpus pipeline on small made-up rows, and the whole pipeline on given tables."""

from __future__ import annotations

import os
import random
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))
from corpora import frame
from kpilake.llm import queries

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
RNG = random.Random(0)
TEXTS = [" ".join("".join(RNG.choices("abcdefghij", k=6)) for _ in range(80)) for _ in range(12)]


def test_one_of_each_group_stays(spark):
    rows = [(5, TEXTS[0], "s"), (3, TEXTS[0], "s"), (3, TEXTS[0], "s"), (None, TEXTS[0], "s"), (None, TEXTS[1], "s"), (None, TEXTS[1], "t")]
    rows += [(7, TEXTS[2], "s"), (8, None, "s"), (9, "", "s")]
    docs = frame(spark, rows)
    left = queries.keep_one_of_each_group(spark, docs, ROOT)
    assert left.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in left.collect()), key=str)
    assert found == sorted([(3, TEXTS[0]), (None, TEXTS[1]), (7, TEXTS[2]), (8, None)], key=str)
    assert queries.keep_one_of_each_group(spark, docs.limit(0), ROOT).collect() == []


def test_tokens_keep_the_order_of_documents(spark):
    order = [4, 1, 9, 1, 7, 2]
    docs = frame(spark, [(i, TEXTS[i], "s") for i in order]).coalesce(1)
    found = queries.tokenize(spark, docs, ROOT).orderBy("start").collect()
    assert [r.doc_id for r in found] == order
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(order))]


def test_benchmark_documents_go(spark):
    item = spark.read.parquet(f"{ROOT}/benchmark.parquet").first()
    docs = frame(spark, [(1, f"{TEXTS[0]} {item.text} {TEXTS[1]}", "s"), (2, TEXTS[2], "s"), (3, None, "s")])
    assert sorted(r.doc_id for r in queries.keep_clean_of_benchmark(spark, docs, ROOT).collect()) == [2, 3]
