"""SimHash near-duplicates: 64-bit fingerprints linked by covering locality-sensitive hashing.

Every fingerprint is filed in 15 tables (for a radius of 3), each under the bits its mask selects. The
masks come from a linear code: bit i carries a vector m(i) of radius + 1 bits, and the mask of v
selects the bits with odd <v, m(i)>. For any ``radius`` differing bits some v is orthogonal to all their
vectors, so the two fingerprints agree under that mask: no pair within the radius is missed.

Equal fingerprints are merged before filing, so a group of copies of any size is one entry. A bucket
that still holds more fingerprints than one task should compare is filed again under finer masks
over the bits its members may differ in; the same guarantee holds there, and the masks end after a few
levels because they leave fewer and fewer free bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpilake.llm.components import connected_components
from kpilake.llm.shared import stored, whole_text

SHINGLES_AT_ONCE = 1 << 16
COMPARED_AT_ONCE = 1 << 17  # pairs of fingerprints, a megabyte


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The SimHash of a text: a bit is set when over half of its shingles' hashes have it.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer words than a shingle is
    one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = [digest(joined[a:b], 42) for a, b in zip(starts[part].tolist(), ends[part].tolist())]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits) per document; ``bits`` is the fingerprint as a signed long. Null text counts as empty."""

    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t, shingle_words) for t in texts.to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), bits(whole_text()).alias("bits"))


def covering_masks(radius: int, within: int = (1 << 64) - 1) -> list[int]:
    """Masks over the bits of ``within`` so that any ``radius`` of these bits are all left out by some mask."""
    free = [i for i in range(64) if within >> i & 1]
    vectors = sorted(range(1, 1 << radius + 1), key=lambda v: (v.bit_count() > 1, v))  # a basis first: no mask is empty
    codes = {bit: vectors[n % len(vectors)] for n, bit in enumerate(free)}
    return [
        sum(1 << bit for bit, code in codes.items() if (v & code).bit_count() & 1) for v in range(1, 1 << radius + 1)
    ]


def _group_links(prints: np.ndarray, ids: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Members of one bucket joined to the smallest id they are connected to inside the bucket."""
    step = max(1, COMPARED_AT_ONCE // len(ids))
    parts = [slice(at, at + step) for at in range(0, len(ids), step)]
    near = [np.bitwise_count(prints[part, None] ^ prints[None, :]) <= radius for part in parts]
    label = ids
    while True:
        lower = np.concatenate([np.where(n, label[None, :], np.iinfo(np.int64).max).min(axis=1) for n in near])
        if (lower == label).all():
            break
        label = lower
    joined = label != ids
    return ids[joined], label[joined]


def _bucket_links(radius: int, largest: int):
    """A mapper over rows sorted by (mask, key): links inside buckets, and the rows of buckets too large."""

    def compare(mask: np.ndarray, key: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> list[tuple]:
        starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
        sizes, prints = np.diff(np.r_[starts, len(mask)]), prints.view(np.uint64)  # bits are counted unsigned
        two = starts[sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= radius]
        found = [(ids[two], ids[two + 1])]
        for at, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            found.append(_group_links(prints[at : at + size], ids[at : at + size], radius))
        return found

    def batch_of(a, b, mask=None, prints=None) -> pa.RecordBatch:
        n = len(a)
        none = pa.nulls(n, pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(a), none if b is None else pa.array(b), none if mask is None else pa.array(mask),
             none if prints is None else pa.array(prints)],
            ["a", "b", "mask", "bits"],
        )

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None  # the bucket that may go on in the next batch
        large = None  # the bucket being passed on for finer masks
        for batch in batches:
            rows = [batch.column(i).to_numpy() for i in range(4)]  # mask, key, bits, node
            if large is not None:
                same = (rows[0] == large[0]) & (rows[1] == large[1])
                yield batch_of(rows[3][same], None, rows[0][same], rows[2][same])
                rows = [c[~same] for c in rows]
            if held is not None:
                rows = [np.concatenate(p) for p in zip(held, rows)]
            if not len(rows[0]):
                continue
            last = int(np.flatnonzero((rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1]))[0])
            done, held = [c[:last] for c in rows], [c[last:] for c in rows]
            if len(done[0]):
                yield from emit(done)
            if len(held[0]) > largest:
                large = (held[0][0], held[1][0])
                yield batch_of(held[3], None, held[0], held[2])
                held = None
        if held is not None:
            yield from emit(held)

    def emit(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        mask, key, prints, ids = rows
        starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
        sizes = np.diff(np.r_[starts, len(mask)])
        wide = np.repeat(sizes > largest, sizes)
        if wide.any():
            yield batch_of(ids[wide], None, mask[wide], prints[wide])
            mask, key, prints, ids = mask[~wide], key[~wide], prints[~wide], ids[~wide]
        if len(mask):
            a, b = (np.concatenate(c) for c in zip(*compare(mask, key, prints, ids)))
            if len(a):
                yield batch_of(a, b)

    return mapper


def near_links(nodes: DataFrame, radius: int = 3, largest_bucket: int = 2048) -> DataFrame:
    """Links (a, b) that connect every two of ``nodes`` (node, bits; bits distinct) within ``radius`` bits.

    Inside a bucket only one link per member is kept, to the smallest node it is connected to there.
    ``largest_bucket`` must be 2 ** radius at least.
    """
    first = covering_masks(radius)
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in first])
    filed = nodes.select("node", "bits", F.explode(masks).alias("mask"))

    @F.arrow_udf("array<long>")
    def finer(mask: pa.Array) -> pa.Array:
        known: dict[int, list[int]] = {}
        for m in set(mask.to_pylist()):
            wide = [(m % (1 << 64)) | x for x in covering_masks(radius, ~m % (1 << 64))]
            known[m] = [x - (1 << 64) if x >> 63 else x for x in wide]
        return pa.array([known[m] for m in mask.to_pylist()], pa.list_(pa.int64()))

    links = None
    while True:
        buckets = (
            filed.select("mask", F.col("mask").bitwiseAND(F.col("bits")).alias("key"), "bits", "node")
            .repartition("mask", "key")
            .sortWithinPartitions("mask", "key", "node")
        )
        found = buckets.mapInArrow(_bucket_links(radius, largest_bucket), "a long, b long, mask long, bits long")
        found = stored(found, "near-links")
        here = found.where("b is not null").select("a", "b")
        links = here if links is None else links.unionByName(here)
        rest = found.where("b is null").select(F.col("a").alias("node"), "bits", "mask")
        if rest.isEmpty():
            return links
        filed = rest.select("node", "bits", F.explode(finer("mask")).alias("mask")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, bits, component_id) per document: its fingerprint and its group of near duplicates.

    Fingerprints at most ``radius`` bits apart are linked; ``component_id`` is the smallest doc_id
    reachable over links, the document itself included. Equal texts share a fingerprint and hence a
    group; texts without words all have fingerprint 0 and link like others. A document without an id is
    returned with a null component and links nothing; a repeated row is returned as often as it occurs.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node"))
    nodes = stored(nodes, "fingerprint-nodes")
    groups = connected_components(near_links(nodes, radius))
    heads = nodes.join(groups, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")
    )
    found = prints.where("doc_id is not null").join(heads, "bits").select("doc_id", "bits", "component_id")
    lost = prints.where("doc_id is null").select("doc_id", "bits", F.lit(None).cast("long").alias("component_id"))
    return found.unionByName(lost)
