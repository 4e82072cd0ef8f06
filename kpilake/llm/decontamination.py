"""Benchmark decontamination by spaced-seed hashing.

A seed is a mask over consecutive words: it hashes the words at its 1s and ignores those at its 0s, so a
passage whose wording was changed at an ignored place still gives the same hash. Hashes of all windows of
the benchmark meet those of all windows of the documents in a join; every hit then lines the item up
with the document and tells the words that agree in place. Words put in or left out shift what follows, so the
agreeing stretches of alignments near each other are added up. An item shorter than a seed is one hash of all its words.

Stretches that many items share, such as the opening words of a kind of question, say nothing about any one of them: they
give no seeds, and an item is judged by the words that are its own.

Only DataFrame expressions run here. The documents' windows are rows of one generated stage and meet the
seeds there while the benchmark is small enough for Spark to broadcast; beyond that the hashes are shuffled, without the
words. These are read again for the documents that have hits, and each hit gets only those that it is compared with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpilake.llm.shared import stored, whole_text

SEEDS = ("111010011", "110101101", "101100111")
FORMULA = 10  # a stretch that more items have is nobody's own
PASSAGE = 25  # words of a long item that are enough to judge by
# Thai, Lao, Burmese, Khmer, Japanese and Chinese letters; all lie in the upper range, where few other texts have any.
UNSPACED = r"([\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}])"
UPPER = r"[\x{E00}-\x{10FFFF}]"


def _words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased; in scripts without spaces every letter is a word."""
    spaced = F.when(text.rlike(UPPER), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")


def _seed_hashes(words: str, at: str, seeds: tuple[str, ...]) -> Column:
    """One hash per seed for the window of ``words`` that starts at ``at``; null if the words end within it."""

    def hashed(seed: str) -> Column:
        found = F.xxhash64(F.lit(int(seed, 2)), *[F.get(F.col(words), F.col(at) + i) for i, bit in enumerate(seed) if bit == "1"])
        return found if len(seed) == min(map(len, seeds)) else F.when(F.col(at) + len(seed) <= F.size(words), found)

    return F.array(*map(hashed, seeds))


def _windows(table: DataFrame, words: str, span: int) -> DataFrame:
    """One row per window of ``span`` words, numbered by its first word in ``at``."""
    last = F.size(words) - span
    return table.where(last >= 0).select("*", F.explode(F.sequence(F.lit(0), last)).alias("at"))


def _with_own_places(items: DataFrame, span: int) -> DataFrame:
    """``items`` (item_key, item) with the places of the words outside stretches of ``span`` words that many items have.

    An item made of such stretches only has all its places, and ``plain`` is false.
    """
    windows = _windows(items, "item", span).select("item_key", "at", F.xxhash64(F.slice("item", F.col("at") + 1, span)).alias("hash"))
    shared = windows.groupBy("hash").agg(F.count_distinct("item_key").alias("n")).where(F.col("n") > FORMULA)
    places = windows.join(shared, "hash", "left_semi").select("item_key", F.explode(F.sequence("at", F.col("at") + span - 1)).alias("place"))
    common = places.groupBy("item_key").agg(F.collect_set("place").alias("common"))
    everywhere = F.when(F.size("item") > 0, F.sequence(F.lit(0), F.size("item") - 1)).otherwise(F.array().cast("array<int>"))
    own = F.array_except(everywhere, F.coalesce("common", F.array().cast("array<int>")))
    found = items.join(common, "item_key", "left").select("item_key", "item", own.alias("own"), everywhere.alias("all"))
    plain = F.size("own") > 0
    return found.select("item_key", "item", F.when(plain, F.col("own")).otherwise(F.col("all")).alias("own"), plain.alias("plain"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: float = 0.5, seeds: tuple[str, ...] = SEEDS
) -> DataFrame:
    """Benchmark items found in documents: one row per document and item, with its best alignment.

    Columns: doc_id, key (hash of id and text, which tells rows without an id apart), item_id, position (word of
    the document at which the item begins; negative if its beginning is cut off), n_same (own words of the item that
    are there in place), overlap (n_same by the item's own words). It is a leak if the share ``overlap`` of them, or of
    any ``PASSAGE`` words in a row of the item, is there; words put in between may be as many as the item has. Own words
    are those outside stretches that more than ``FORMULA`` different items have. Items shorter than a seed must be there
    word for word. Texts without words match nothing. Repeated rows give one result. Documents may be of any length.
    """
    span = max(map(len, seeds))
    named = benchmark.select("item_id", _words(whole_text()).alias("item"))
    named = stored(named.select("item_id", "item", F.xxhash64("item").alias("item_key")).distinct(), "benchmark-words")
    items = stored(_with_own_places(named.select("item_key", "item").distinct(), span), "benchmark-items")
    hashed = _windows(items, "item", span).select(
        "item_key", "plain", F.col("at").alias("item_at"), F.explode(_seed_hashes("item", "at", seeds)).alias("seed")
    )
    shared = hashed.groupBy("seed").agg(F.count_distinct("item_key").alias("n")).where(F.col("n") > FORMULA)
    telling = hashed.join(shared.withColumn("shared", F.lit(True)), "seed", "left").where("shared is null or not plain")
    hashed = telling.select("item_key", "item_at", "seed")
    lengths = items.where(F.size("item").between(1, span - 1)).select(F.size("item").alias("n")).distinct().collect()
    whole = tuple("1" * row.n for row in lengths)
    for seed in whole:
        short = items.where(F.size("item") == len(seed)).select("item_key", "item", F.lit(0).alias("at"))
        hashed = hashed.unionByName(
            short.select("item_key", F.col("at").alias("item_at"), F.explode(_seed_hashes("item", "at", (seed,))).alias("seed"))
        )
    hashed = stored(hashed, "benchmark-seeds")

    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), whole_text().alias("text"))
    texts = keyed.select("doc_id", "key", F.explode(F.array(_words(F.col("text")))).alias("words"))
    windows = _windows(texts, "words", min(map(len, seeds + whole))).select(
        "doc_id", "key", "at", F.explode(_seed_hashes("words", "at", seeds + whole)).alias("seed")
    )
    hits = windows.join(hashed, "seed").select("doc_id", "key", "item_key", (F.col("at") - F.col("item_at")).alias("position"))
    hits = stored(hits.distinct(), "benchmark-hits")
    hit_texts = keyed.join(hits.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    hit_texts = hit_texts.select("key", F.explode(F.array(_words(F.col("text")))).alias("words"))
    size, position = F.size("item"), F.col("position")
    beside = F.slice("words", F.greatest(position, F.lit(0)) + 1, size + F.least(position, F.lit(0)))
    compared = hits.join(items, "item_key").join(hit_texts, "key").select(
        "doc_id", "key", "item_key", "position", size.alias("size"), "item", "own", beside.alias("beside")
    )
    cut = F.least(position, F.lit(0))
    agree = F.filter("own", lambda i: F.get("beside", i + cut) == F.get("item", i))
    lined_up = compared.select("doc_id", "key", "item_key", "position", "size", F.size("own").alias("n"), agree.alias("agree"))

    def in_stretch(place: Column, k: Column) -> Column:
        """One of four agreeing words within a seed's length; others may agree by chance."""
        return F.greatest(*[
            F.coalesce(F.get("agree", k + 3 - i) - F.get("agree", k - i) < span, F.lit(False)) for i in range(4)
        ])

    # Any two alignments at most an item's length apart share one of the blocks that they are filed in.
    block = F.floor(F.col("position") / F.col("size"))
    filed = lined_up.select("*", F.explode(F.array(block, block - 1)).alias("block"))
    group = ["doc_id", "key", "item_key"]
    passages = filed.select("*", F.explode_outer(F.filter("agree", in_stretch)).alias("place")).groupBy(*group, "n", "block").agg(
        F.array_sort(F.collect_set("place")).alias("places"),
        F.max(F.struct(F.size("agree").alias("n_same"), (-F.col("position")).alias("before"))).alias("best"),
    )
    width = F.least("n", F.lit(PASSAGE))
    densest = F.array_max(F.transform("places", lambda first, k: F.size(
        F.filter(F.slice("places", k + 1, width), lambda place: place < first + width)
    )))
    leaks = passages.where((F.col("best.n_same") >= overlap * F.col("n")) | (densest >= overlap * width))
    best = leaks.groupBy(*group).agg(
        F.max(F.struct(F.greatest(F.size("places"), "best.n_same").alias("n_same"), "best.before", "n")).alias("best")
    )
    return best.join(named.select("item_key", "item_id"), "item_key").select(
        "doc_id", "key", "item_id", (-F.col("best.before")).alias("position"), "best.n_same",
        (F.col("best.n_same") / F.col("best.n")).alias("overlap"),
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame, overlap: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns unchanged."""
    leaked = stored(find_leaks(docs, benchmark, overlap).select(F.col("key").alias("leaked_key")).distinct(), "leaked")
    return docs.join(leaked, F.xxhash64(docs["doc_id"], docs["text"]) == leaked["leaked_key"], "left_anti")
