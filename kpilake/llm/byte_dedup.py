"""Removal of repeated byte strings with suffix arrays.

A byte goes when a string of 100 bytes (by default) around it also starts earlier in the corpus. Strings that could
repeat are brought together by anchor; each task joins its share into one text, sorts its suffixes by induced sorting
and reads equal strings off the permuted common prefixes of neighbours in that order.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpilake.llm.repeats import Tokens, removed_mask, repeated_windows, with_covered
from kpilake.llm.suffix_array import common_prefixes, suffix_array

BYTE_HASHES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)
SHARD_BYTES = 1 << 19


def _bytes_of(text: bytes) -> Tokens:
    places = np.arange(len(text))
    return Tokens(BYTE_HASHES[np.frombuffer(text, np.uint8)], places, places + 1)


def repeats_in(shard: list[tuple], window: int) -> Iterator[tuple[int, int, int]]:
    """Runs of windows of the shard's pieces (anchor, doc_id, start, n, text) that begin earlier in the shard."""
    sizes = np.array([len(p[4]) + 1 for p in shard])
    joined = np.frombuffer(b"\0".join(p[4] for p in shard), np.uint8).astype(np.int32) + 2
    ends = np.cumsum(sizes) - 1
    joined[ends[:-1]] = 1  # between pieces
    s = np.r_[joined, 1, 0]
    sa = suffix_array(s)
    common = common_prefixes(s, sa, window)
    piece = np.repeat(np.arange(len(shard)), sizes)
    offset = np.arange(len(piece)) - np.repeat(np.r_[0, ends[:-1] + 1], sizes)
    whole = offset + window < np.repeat(sizes, sizes)
    ordered = sa[sa < len(piece)]
    ordered = ordered[whole[ordered]]
    if not len(ordered):
        return
    # Suffixes that begin with the same window stand together: each has the window in common with the one before.
    _, doc = np.unique(np.array([p[1] for p in shard]), return_inverse=True)
    place = doc[piece[ordered]].astype(np.int64) << 40 | np.array([p[2] for p in shard])[piece[ordered]] + offset[ordered]
    heads = np.flatnonzero(np.r_[True, common[ordered[1:]] < window])
    earliest = np.repeat(np.minimum.reduceat(place, heads), np.diff(np.r_[heads, len(ordered)]))
    repeated = np.sort(ordered[place > earliest])
    if not len(repeated):
        return
    first = np.flatnonzero(np.r_[True, np.diff(repeated) > 1])
    for at, n in zip(repeated[first].tolist(), np.diff(np.r_[first, len(repeated)]).tolist()):
        _, doc_id, start, _, _ = shard[piece[at]]
        yield doc_id, start + int(offset[at]), n


def remove_repeated_bytes(docs: DataFrame, window: int = 100, **limits: int) -> DataFrame:
    """(doc_id, text, kept, n_bytes, n_removed, n_spans) per document; ``kept`` are the remaining bytes.

    Matches never cross documents and are judged on the texts as given. Of equal strings the one in the smallest
    doc_id stays, within a document the first. Null text counts as empty. A document without an id is kept whole and
    removes nothing elsewhere; rows that repeat a doc_id must repeat its text and get the same result.
    """

    def compare(rows: Iterator[tuple]) -> Iterator[tuple[int, int, int]]:
        shard, size, anchor = [], 0, None
        for row in rows:
            if size > SHARD_BYTES and row[0] != anchor:
                yield from repeats_in(shard, window)
                shard, size = [], 0
            anchor = row[0]
            shard.append(row)
            size += len(row[4])
        if shard:
            yield from repeats_in(shard, window)

    repeats = repeated_windows(
        docs, _bytes_of, window, 16, compare, lambda text, i: F.substring(text, i + 1, F.lit(window)), True, **limits
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, covered in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                gone = removed_mask(len(data), covered)
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + bool(len(gone) and gone[0])
                rows.append((doc_id, text, data[~gone].tobytes(), len(data), int(gone.sum()), spans))
            if rows:
                kinds = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
                names = ["doc_id", "text", "kept", "n_bytes", "n_removed", "n_spans"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "doc_id long, text string, kept binary, n_bytes long, n_removed long, n_spans long"
    return with_covered(docs, repeats, window).mapInArrow(remove, schema)
