"""Small corpora that the tests make up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, anchor string, bits int, key int, copy_no int"


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A documents table of (doc_id, text, source) rows with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None, s, "a", 1, 2, 3) for i, t, s in rows], SCHEMA)


def invented_texts(seed: int = 0, n: int = 60) -> list[tuple]:
    """Invented prose with shared passages, copies, near copies, repetition, and odd rows: null, empty, blank."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé,", k=rng.randint(1, 6))) for _ in range(300)]
    spaces = [" ", " ", " ", "\n", "  ", "\t"]

    def prose(k: int) -> str:
        return "".join(w + rng.choice(spaces) for w in rng.choices(words, k=k))

    shared, rows = [prose(70), prose(55), prose(120)], []
    for i in range(n):
        kind = rng.randrange(7)
        text = prose(rng.randint(1, 150))
        if kind == 0:
            text += rng.choice(shared) + prose(20)
        elif kind == 1 and rows:
            text = rng.choice(rows)[1] or ""
        elif kind == 2 and rows:
            text = (rng.choice(rows)[1] or "").replace(rng.choice(words), "changed", 1)
        elif kind == 3:
            text = rng.choice(shared)[rng.randint(0, 80) :] + rng.choice(shared)
        elif kind == 4:
            text = prose(rng.randint(1, 9)) * rng.randint(1, 40)
        rows.append((i * 3 - 5, text, f"s{i % 3}"))
    return [*rows, (1000, None, "s0"), (1001, "", None), (1002, " \n ", "s1"), (1003, "x" * 400, "s1"), (1004, "x" * 399, "s1")]
