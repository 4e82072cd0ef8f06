"""Passages that occur again elsewhere, found without comparing documents in pairs.

A window is a fixed number of consecutive tokens (bytes or words). Every window is anchored at the token group in
it with the smallest hash, so equal windows have equal anchors wherever they stand, and neighbouring windows mostly
share theirs: a document falls into a few pieces, each a run of windows with one anchor. Pieces sorted by anchor and
content then show in one pass

- which pieces repeat an earlier piece as a whole: all their windows occur earlier, and
- which anchors have different pieces: only these few need their text, to find the windows they share.

The sort deals rows out by range, so an anchor of any frequency is spread over tasks; where a range cuts an anchor in
two, both parts go on to the second step, which is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpilake.llm.shared import stored, whole_text

ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
RUN_BITS = 16  # a piece's number of windows is kept in the low bits of its place
TOKENS_AT_ONCE = 1 << 18
PIECES = "anchor long, content long, doc_id long, place long, at long, size long"


class Tokens(NamedTuple):
    """A text's tokens: a 64-bit hash of each, and the bytes it takes (first and after the last)."""

    hashes: np.ndarray
    first: np.ndarray
    after: np.ndarray


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * ODD
    return h ^ (h >> np.uint64(29))


def pieces(hashes: np.ndarray, window: int, group: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, number of windows, anchor hash, content hash.

    ``group`` is the number of tokens an anchor spans, a power of two.
    """
    grams, width = hashes, 1
    while width < group:
        grams = _mixed(grams[:-width] * ODD + grams[width:])
        width *= 2
    # The smallest hash of a window, the leftmost of equal ones: positions fill the low bits.
    bits = np.uint64(max(1, len(hashes).bit_length()))
    best, width, span = (grams >> bits) << bits | np.arange(len(grams), dtype=np.uint64), 1, window - group + 1
    while width < span:
        step = min(width, span - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    lead = (best & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, lead[1:] != lead[:-1]])
    count = np.diff(np.r_[first, len(lead)])
    # A polynomial over the tokens, moved to exponent 0, identifies the content.
    power = np.cumprod(np.full(len(hashes), ODD))
    total = np.r_[np.uint64(0), np.cumsum(_mixed(hashes) * power)]
    back = np.cumprod(np.full(len(hashes), INVERSE))
    content = (total[first + count + window - 1] - total[first]) * back[first]
    return first, count, _mixed(grams[lead[first]]), _mixed(content + count.astype(np.uint64))


def _cut_up(tokens_of: Callable[[bytes], Tokens], window: int, group: int):
    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = tokens_of(text.as_py().encode("utf-8", "surrogatepass"))
                for at in range(0, len(tokens.hashes) - window + 1, TOKENS_AT_ONCE):
                    part = tokens.hashes[at : at + TOKENS_AT_ONCE + window - 1]
                    first, count, anchor, content = pieces(part, window, group)
                    first = first + at
                    begin = tokens.first[first]
                    yield doc_id, anchor, content, first << RUN_BITS | count, begin, tokens.after[first + count + window - 2] - begin

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for doc_id, *columns in mapper(batches):
            held.append((np.full(len(columns[0]), doc_id), *columns))
            rows += len(columns[0])
            if rows > 50_000:
                yield as_batch(held)
                held, rows = [], 0
        if held:
            yield as_batch(held)

    def as_batch(held: list[tuple]) -> pa.RecordBatch:
        doc_id, anchor, content, place, at, size = (np.concatenate(c) for c in zip(*held))
        columns = [anchor.view(np.int64), content.view(np.int64), doc_id, place, at, size]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "doc_id", "place", "at", "size"])

    return gathered


def _sort_out(within_documents: bool):
    """Rows in order of anchor, content and place: whole repeats (anchor null), and pieces of anchors that vary."""

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = None  # anchor, content, first doc_id and whether the anchor varies, as of the last row
        held: list[list[np.ndarray]] = []  # firsts of the last anchor while it has one content
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(i).to_numpy() for i in range(6)]
            anchor, content, doc_id = rows[:3]
            n = len(anchor)
            new_anchor = np.r_[seen is None or anchor[0] != seen[0], anchor[1:] != anchor[:-1]]
            new = new_anchor | np.r_[seen is None or content[0] != seen[1], content[1:] != content[:-1]]
            start = np.maximum.accumulate(np.where(new, np.arange(n), -1))
            first_doc = np.where(start >= 0, doc_id[start], seen[2] if seen else 0)
            first = new if within_documents else doc_id == first_doc
            whole = [c[~first] for c in rows]
            # An anchor varies when a second content begins in it; the task's first anchor may have begun before.
            group = np.cumsum(new_anchor)
            varies = np.zeros(group[-1] + 1, bool)
            varies[group[new & ~new_anchor]] = True
            if seen is None:
                varies[1] = True
            elif seen[3]:
                varies[0] = True
            if held and not new_anchor[0] and varies[0]:
                yield from out(held, True)
            if held and (new_anchor.any() or varies[0]):
                held = []
            last_group = group == group[-1]
            keep = first & varies[group]
            yield from out([[c[keep] for c in rows]], True)
            if not varies[group[-1]]:
                held.append([c[first & last_group] for c in rows])
            yield from out([whole], False)
            seen = (anchor[-1], content[-1], first_doc[-1], bool(varies[group[-1]]))
        yield from out(held, True)  # the last anchor may go on in the next task

    def out(parts: list[list[np.ndarray]], with_anchor: bool) -> Iterator[pa.RecordBatch]:
        if sum(len(p[0]) for p in parts):
            anchor, _, doc_id, place, at, size = (np.concatenate(c) for c in zip(*parts))
            first = pa.array(anchor) if with_anchor else pa.nulls(len(anchor), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [first, *map(pa.array, (doc_id, place, at, size))], ["anchor", "doc_id", "place", "at", "size"]
            )

    return mapper


def _by_window(pieces: DataFrame, window_text: Callable[[Column, Column], Column], within_documents: bool) -> DataFrame:
    """Repeated windows of anchors with more different pieces than one task should hold: compared window by window."""
    windows = pieces.select("doc_id", "start", "text", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
    windows = windows.select(
        "doc_id", (F.col("start") + F.col("i")).alias("start"), F.sha2(window_text(F.col("text"), F.col("i")), 256).alias("key")
    )
    first = windows.groupBy("key").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    later = "first < struct(doc_id, start)" if within_documents else "first.doc_id < doc_id"
    return windows.join(first, "key").where(later).select("doc_id", "start", F.lit(1).cast("long").alias("n"))


def repeated_windows(
    docs: DataFrame,
    tokens_of: Callable[[bytes], Tokens],
    window: int,
    group: int,
    compare: Callable[[Iterator[tuple]], Iterator[tuple[int, int, int]]],
    window_text: Callable[[Column, Column], Column],
    within_documents: bool,
    largest_group: int = 20_000,
) -> DataFrame:
    """(doc_id, start, n): runs of ``n`` windows from token ``start`` on that also begin earlier.

    Earlier means in a document of smaller doc_id or, ``within_documents``, before them in their own. ``compare`` gets a
    task's pieces (anchor, doc_id, start, n, text) in order of anchor, doc_id and start, an anchor always whole, and
    yields the runs that repeat. An anchor with more than ``largest_group`` different pieces is compared by the
    hashes of its windows instead, which ``window_text`` cuts out of a piece. Rows without a doc_id take no part.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    order = ["anchor", "content", "doc_id", "place"]
    cut = texts.mapInArrow(_cut_up(tokens_of, window, group), PIECES)
    found = cut.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _sort_out(within_documents), "anchor long, doc_id long, place long, at long, size long"
    )
    found = found.withColumns({"start": F.shiftright("place", RUN_BITS), "n": F.col("place").bitwiseAND((1 << RUN_BITS) - 1)})
    found = stored(found.drop("place"), "pieces")

    varied = found.where("anchor is not null").distinct()
    own_text = F.expr("substring(cast(text as binary), cast(at + 1 as int), cast(size as int))")
    varied = varied.join(texts, "doc_id").select("anchor", "doc_id", "start", "n", own_text.alias("text"))
    varied = stored(varied, "varied-pieces")
    large = varied.groupBy("anchor").count().where(F.col("count") > largest_group).select("anchor")
    large = stored(large, "large-groups")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        part: list[tuple] = []
        for run in compare(rows):
            part.append(run)
            if len(part) == 10_000:
                yield as_batch(part)
                part = []
        if part:
            yield as_batch(part)

    def as_batch(part: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part)], ["doc_id", "start", "n"])

    usual = varied.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    shared = usual.mapInArrow(compared, "doc_id long, start long, n long")
    rest = _by_window(varied.join(large, "anchor", "left_semi"), window_text, within_documents)
    return found.where("anchor is null").select("doc_id", "start", "n").unionByName(shared).unionByName(rest)


def with_covered(docs: DataFrame, repeats: DataFrame, window: int) -> DataFrame:
    """(doc_id, text, covered): each document with its repeated stretches as an array of (first token, token after)."""
    part = F.struct(F.col("start").alias("first"), (F.col("start") + F.col("n") + window - 1).alias("after"))
    covered = repeats.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set(part).alias("covered"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return texts.join(covered, F.col("doc_id") == F.col("of_doc"), "left").select("doc_id", "text", "covered")


def removed_mask(n: int, covered: list[dict] | None) -> np.ndarray:
    """True for each of ``n`` tokens that lies in a covered stretch."""
    edge = np.zeros(n + 1, np.int64)
    if covered:
        np.add.at(edge, [c["first"] for c in covered], 1)
        np.add.at(edge, [c["after"] for c in covered], -1)
    return np.cumsum(edge[:n]) > 0
