"""Document fingerprints from improbable features: similarity digests in chained Bloom filters.

Every window of 64 bytes is ranked by how rare its entropy is among all windows of the corpus. A window that is
the rarest of 32 neighbours for at least 8 places in a row is a feature: two texts that share a passage
choose the same features in it, wherever it stands. Features go into Bloom filters of 2,048 bits, and a filter that
has 160 is followed by a new one, so a fingerprint grows with its text. The likeness of two fingerprints is the
overlap of their filters' bits, scaled so that chance gives 0 and equality 1.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpilake.llm.shared import whole_text

WINDOW = 64
NEIGHBOURS, POPULAR = 32, 8
FILTER_BITS, FILTER_FEATURES, BITS_PER_FEATURE = 2048, 160, 5
LEVELS = 256  # steps in which entropy is measured
MIXER = np.uint64(0x9E3779B97F4A7C15)

_counts = np.arange(WINDOW + 1, dtype=np.float64)
# What a byte value adds to a window's entropy by its count, in whole units so that sums are exact.
_TERM = np.round(np.where(_counts > 0, _counts * np.log2(np.maximum(_counts, 1)), 0) * 1024).astype(np.int32)
_FULL = int(_TERM[WINDOW])


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of every window of 64 bytes, as a level of 0 (all bytes equal) to 255 (all different)."""
    n = len(data) - WINDOW + 1
    later, earlier = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = data[lag:] == data[:-lag]
        later[:-lag] += same  # equal bytes among the 63 after this one
        earlier[lag:] += same  # and among the 63 before
    gone, come = later[: n - 1], earlier[WINDOW:]
    change = (_TERM[gone] - _TERM[gone + 1]) + (_TERM[come + 1] - _TERM[come])
    first = int(_TERM[np.bincount(data[:WINDOW], minlength=256)].sum())
    total = np.r_[first, first + np.cumsum(change, dtype=np.int64)]
    return ((_FULL - total) * (LEVELS - 1) // _FULL).astype(np.uint8)


def levels_of_each(texts: list[bytes], at_once: int = 1 << 16) -> Iterator[np.ndarray]:
    """``entropy_levels`` of every text, measured over many short texts at once; none for one below a window."""
    part: list[bytes] = []
    size = 0
    for text in [*texts, None]:
        if part and (text is None or size + len(text) > at_once):
            joined = np.frombuffer(b"".join(part), np.uint8)
            levels = entropy_levels(joined) if size >= WINDOW else joined[:0]
            ends = np.cumsum([len(p) for p in part])
            for p, end in zip(part, ends.tolist()):
                yield levels[end - len(p) : max(end - WINDOW + 1, end - len(p))]
            part, size = [], 0
        if text is not None:
            part.append(text)
            size += len(text)


def level_counts(docs: DataFrame) -> np.ndarray:
    """How many windows of the corpus have each entropy level; one number per level comes to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for levels in levels_of_each([_bytes(t) for t in batch.column(0).to_pylist()]):
                seen += np.bincount(levels, minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS), pa.int32()), pa.array(seen)], ["level", "n"])

    counts = np.zeros(LEVELS, np.int64)
    for row in docs.select(whole_text()).mapInArrow(count, "level int, n long").groupBy("level").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def _feature_starts(rarity: np.ndarray) -> np.ndarray:
    """Windows that stay the rarest of their neighbours while the neighbourhood moves on by several places."""
    n = len(rarity)
    order = rarity.astype(np.int64) << 40 | np.arange(n)  # ties: the leftmost
    span = min(NEIGHBOURS, n)
    best, width = order, 1
    while width < span:
        step = min(width, span - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    lead = best & (1 << 40) - 1
    starts = np.flatnonzero(np.r_[True, lead[1:] != lead[:-1]])
    held = np.diff(np.r_[starts, len(lead)])
    return lead[starts[held >= min(POPULAR, held.max())]]


def fingerprints(texts: list[str], rarity: np.ndarray) -> list[np.ndarray]:
    """Each text's Bloom filters, one row of 256 bytes a filter; ``rarity`` ranks entropy levels, rarest lowest.

    A text shorter than a window is one feature; the empty text has no filter.
    """
    data = [_bytes(t) for t in texts]
    return [_filters(np.frombuffer(d, np.uint8), rarity[levels]) for d, levels in zip(data, levels_of_each(data))]


def _filters(data: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    if not len(data):
        return np.zeros((0, FILTER_BITS // 8), np.uint8)
    if len(data) < WINDOW:
        features = np.pad(data, (0, WINDOW - len(data)))[None]
    else:
        features = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[_feature_starts(rarity)]
    words = np.ascontiguousarray(features).view("<u8")
    mixed = np.zeros(len(words), np.uint64)
    for column in words.T:
        mixed = (mixed ^ column) * MIXER
        mixed ^= mixed >> np.uint64(29)
    _, first = np.unique(mixed, return_index=True)
    mixed = mixed[np.sort(first)]  # a repeated feature counts once
    chain = np.arange(len(mixed)) // FILTER_FEATURES
    bits = np.zeros((chain[-1] + 1, FILTER_BITS), bool)
    for i in range(BITS_PER_FEATURE):
        bits[chain, (mixed >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = True
    return np.packbits(bits, axis=1)


def likeness(a: np.ndarray, b: np.ndarray, at_once: int = 256) -> float:
    """0 to 1: how far the shorter chain's filters are contained in their best partners of the other chain."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if a.shape == b.shape and (a == b).all():
        return 1.0
    if len(a) > len(b):
        a, b = b, a
    ones_a, ones_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64).astype(np.float32) for x in (a, b))
    best = np.zeros(len(a), np.float32)
    right = [np.unpackbits(b[i : i + at_once], axis=1).astype(np.float32) for i in range(0, len(b), at_once)]
    for i in range(0, len(a), at_once):
        left = np.unpackbits(a[i : i + at_once], axis=1).astype(np.float32)
        for k, part in enumerate(right):
            own, other = ones_a[i : i + at_once, None], ones_b[None, k * at_once : (k + 1) * at_once]
            chance, most = own * other / FILTER_BITS, np.maximum(own, other)
            share = np.clip((left @ part.T - chance) / np.maximum(most - chance, 1), 0, 1).max(axis=1)
            best[i : i + at_once] = np.maximum(best[i : i + at_once], share)
    return float(np.average(best, weights=ones_a))


def rarity_of(counts: np.ndarray) -> np.ndarray:
    """Rank per entropy level, the rarest level first; levels that flat, repetitive bytes have come last."""
    flat = np.arange(LEVELS) < LEVELS // 4
    rank = np.empty(LEVELS, np.int64)
    rank[np.lexsort((np.arange(LEVELS), counts, flat))] = np.arange(LEVELS)
    return rank


def with_fingerprints(docs: DataFrame, rarity: np.ndarray, column: str = "fingerprint") -> DataFrame:
    """``docs`` with each whole text's fingerprint as base64; null text counts as empty, whose fingerprint is ""."""

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([b64encode(f.tobytes()).decode() for f in fingerprints(texts.to_pylist(), rarity)], pa.string())

    return docs.withColumn(column, digest(whole_text()))


def _in_order_with_successors(docs: DataFrame) -> DataFrame:
    """(doc_id, text, extra) dealt out in runs of descending doc_id, each run followed by the next run's first rows.

    Runs begin at ids that occur in the table, so the row after a run is known without looking at it; the last run is
    followed by the first row of all. ``extra`` marks the rows repeated for that.
    """
    lowest = -(1 << 63)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("doc_id"), whole_text().alias("text"))
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = F.array(*[F.lit((i + 1) / runs) for i in range(runs)])
    found = docs.agg(F.percentile_approx("doc_id", places, 10 * runs + 1000), F.max("doc_id")).first()
    heads = np.unique(np.array([*(found[0] or []), *([] if found[1] is None else [found[1]])], np.int64))

    @F.arrow_udf("array<int>")
    def runs_of(ids: pa.Array) -> pa.Array:
        """A row's run, and the run before it for a run's first row."""
        ids = ids.to_numpy()
        own = np.searchsorted(heads, ids)  # run i ends above head i - 1 and begins at head i
        before = np.where(heads[own] == ids, (own + 1) % len(heads), -1)
        return pa.array([[a] if b < 0 else [a, b] for a, b in zip(own.tolist(), before.tolist())], pa.list_(pa.int32()))

    dealt = docs.select("doc_id", "text", F.posexplode(runs_of("doc_id")).alias("extra", "run"))
    dealt = dealt.repartitionById(max(len(heads), 1), F.col("run"))
    return dealt.sortWithinPartitions("run", "extra", F.desc("doc_id"), "text").select("doc_id", "text", "extra")


def compare_with_edits(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """How fingerprints react to edits: each document against an edited self and against its successor.

    The successor is the next document in descending doc_id order (after the last: the first; rows without an id come
    last, equal ids in the order of their texts). The edited text has its last third replaced by as much of
    the successor's beginning. Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next. Null text counts as empty; two empty texts are alike, an empty and another text are not.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # the last document so far, whose successor is still to come
        for batch in batches:
            ids, texts, extra = (batch.column(i).to_pylist() for i in range(3))
            rows = held + list(zip(ids, texts, fingerprints(texts, rarity), extra))
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[3]]
            held = rows[-1:]
            edited = [a[1][: len(a[1]) - len(a[1]) // 3] + b[1][: len(a[1]) // 3] for a, b in pairs]
            prints = fingerprints(edited, rarity)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([a[0] for a, _ in pairs], pa.int64()),
                    pa.array([len(a[1]) for a, _ in pairs], pa.int64()),
                    pa.array([sha256(_bytes(e)).hexdigest() for e in edited], pa.string()),
                    pa.array([b64encode(a[2].tobytes()).decode() for a, _ in pairs], pa.string()),
                    pa.array([b64encode(p.tobytes()).decode() for p in prints], pa.string()),
                    pa.array([likeness(a[2], p) for (a, _), p in zip(pairs, prints)], pa.float64()),
                    pa.array([likeness(a[2], b[2]) for a, b in pairs], pa.float64()),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    compared = _in_order_with_successors(docs).mapInArrow(compare, schema)
    return compared.withColumn("doc_id", F.when(F.col("doc_id") > -(1 << 63), F.col("doc_id")))
