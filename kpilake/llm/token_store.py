"""Tokenised corpus on disk with direct access to any token.

Token ids are kept in directly addressable codes. The lowest eight bits of every id form level 0; a bitmap
beside them marks the ids that go on, whose next eight bits form level 1, and so on. To read token i, take its
byte, and while its bit is set, count the set bits before it, which is its place one level up. Counts up
to every 512th bit are stored (the rank directory), so reading a token touches a few bytes per level and
decodes nothing else.

A store is a folder of two Parquet tables. ``segments`` holds the codes of whole documents in ascending doc_id
order or in the order in which they came, a bounded number of tokens a row unless one document has more; ``shards`` holds the position in the corpus
at which each shard begins. Spark writes both, so a lost executor only repeats its own shards.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilake.llm.shared import whole_text

LEVEL_BITS = 8
RANK_BYTES = 64
LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("levels", pa.list_(LEVEL)),
])
SEGMENT_DDL = (
    "shard int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Directly addressable codes of unsigned ids: per level the bytes, the continuation bitmap and its ranks."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest >> LEVEL_BITS != 0
        bitmap = np.packbits(more, bitorder="little")
        ones = np.bitwise_count(np.pad(bitmap, (0, -len(bitmap) % RANK_BYTES))).reshape(-1, RANK_BYTES).sum(axis=1)
        ranks = np.r_[0, np.cumsum(ones)][:-1].astype("<u8")
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bitmap.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> LEVEL_BITS
        if not len(rest):
            return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment, in order."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").view(bool)
        chunks[more] |= ids << LEVEL_BITS
        ids = chunks
    return ids


def token_at(levels: list[dict[str, bytes]], i: int) -> int:
    """Token ``i`` of a segment, read from its own bytes and the rank directory only."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][i] << LEVEL_BITS * depth
        more = level["more"]
        if not more[i >> 3] >> (i & 7) & 1:
            return value
        block = (i >> 3) // RANK_BYTES
        before = int.from_bytes(more[block * RANK_BYTES : i >> 3], "little").bit_count()
        before += (more[i >> 3] & (1 << (i & 7)) - 1).bit_count()
        i = int.from_bytes(level["ranks"][block * 8 : block * 8 + 8], "little") + before
    return value


# Latin letters, then ASCII punctuation. Such a word's letters and punctuation are tokenised apart.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-į]+)([!-/:-@\[-`{-~]*)")


class WordCodes(dict):
    """Words and their ids as bytes; an unknown word is encoded on request, and kept while there is room.

    Letter case and adjoining punctuation don't change a plain word's tokens, so all such forms are encoded once. Its
    lower-case letters need no normalising or splitting and go to the model at once.
    """

    def __init__(self, tokenizer, most: int) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.model, self.most = tokenizer, tokenizer.model, most
        # The model's letters stand for bytes: most for their own code, the others for the remaining bytes in order.
        letters = ByteLevel.alphabet()
        others = iter(sorted(letters)[-sum(ord(c) > 255 for c in letters) :])
        self.letters = {byte: chr(byte) if chr(byte) in letters else next(others) for byte in range(256)}

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            code = _encoded(self.tokenizer, word)
        elif plain[2]:
            code = self[plain[1]] + self[plain[2]]
        elif not word.islower():
            code = self[word.lower()]
        else:
            spelt = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            code = np.array([token.id for token in self.model.tokenize(spelt)], "<u4").tobytes()
        if len(self) < self.most:
            self[word] = code
        return code


def _encoded(tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=4)
def text_encoder(path: str, by_word: bool = False, remembered: int = 1 << 18) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian 32-bit integers, by the tokenizer file at ``path``.

    ``by_word`` is for tokenizers that drop white space and letter case and part letters from punctuation: each
    distinct word is then encoded once and remembered, up to ``remembered`` words (some 50 MB, held as long as the
    Python worker lives); words met later, the rare ones, are encoded anew each time. The result is the same, many times faster.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    if not by_word:
        return lambda text: _encoded(tokenizer, text)
    code_of = WordCodes(tokenizer, remembered).__getitem__
    return lambda text: b"".join(map(code_of, text.replace("\n", " ").split(" ")))


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, by_word: bool = False, segment_tokens: int = 1 << 19,
    in_order: bool = True,
) -> None:
    """Tokenise every text, end each document with ``end_id`` and write the store to the new ``folder``.

    Documents are stored in ascending doc_id order, those without an id first and rows of equal id in the order
    of their texts. Without ``in_order`` they keep the order of ``docs``, such as a random one, and aren't shuffled. Null
    text counts as empty: its document has the end id only. Other columns aren't stored.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer, by_word), np.array([end_id], "<u4").tobytes()
        shard, start = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        codes: list[bytes] = []

        def segment() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(codes), "<u4")
            row = {
                "shard": shard, "start": start, "n_tokens": len(tokens), "doc_ids": ids,
                "doc_tokens": [len(c) // 4 for c in codes], "levels": encode_levels(tokens),
            }
            return pa.RecordBatch.from_pylist([row], SEGMENT_SCHEMA)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                code = encode(text.as_py()) + end
                ids.append(doc_id)
                codes.append(code)
                held += len(code) // 4
                if held >= segment_tokens:
                    yield segment()
                    start, held, ids, codes = start + held, 0, [], []
        if ids:
            yield segment()

    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    if in_order:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(segments, SEGMENT_DDL).write.parquet(f"{folder}/segments")

    # One row per shard: as many as the write had tasks.
    sizes = spark.read.parquet(f"{folder}/segments").groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    before = F.expr("sum(n_tokens) over (order by shard rows between unbounded preceding and 1 preceding)")
    sizes.select("shard", F.coalesce(before, F.lit(0)).alias("first_token"), "n_tokens").coalesce(1).write.parquet(
        f"{folder}/shards"
    )


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The store's segments with ``start`` counted from the beginning of the corpus."""
    shards = spark.read.parquet(f"{folder}/shards").select("shard", "first_token")
    segments = spark.read.parquet(f"{folder}/segments").join(shards, "shard")
    return segments.withColumn("start", F.col("start") + F.col("first_token")).drop("first_token")


def read_token(spark: SparkSession, folder: str, position: int) -> int:
    """The token at ``position`` of the corpus; IndexError beyond its end."""
    shard = spark.read.parquet(f"{folder}/shards").where(
        F.lit(position).between(F.col("first_token"), F.col("first_token") + F.col("n_tokens") - 1)
    ).first()
    if shard is None:
        raise IndexError(position)
    inside = position - shard.first_token
    holds = (F.col("shard") == shard.shard) & F.lit(inside).between(F.col("start"), F.col("start") + F.col("n_tokens") - 1)
    segment = spark.read.parquet(f"{folder}/segments").where(holds).first()
    return token_at([level.asDict() for level in segment.levels], inside - segment.start)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per stored document, decoded from the store.

    ``start`` is the number of ids before the document; the checksum is over its ids as little-endian 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = memoryview(decode_levels(row["levels"]).astype("<u4").tobytes())
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(tokens[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes),
                     pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    columns = read_segments(spark, folder).select("start", "doc_ids", "doc_tokens", "levels")
    return columns.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
