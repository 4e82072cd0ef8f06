"""Alignment of two tokenizers over a corpus: which of their tokens cover the same bytes, and how common each pair is.

Texts are deduplicated first: a shuffle by the full text leaves every distinct text once, with the number of documents
that have it. Each is tokenised and aligned once, and counts for as many documents.

Tokenised texts are stored in blocks of some megabytes. A block holds every word, here what stands between single spaces,
once: neither tokenizer joins anything across such a space, so a word's tokens and links are the same wherever it stands,
and the block tells the pairs of tokens that it links and in how many documents. The counts of all blocks are added up,
every block is sent the sums of its own pairs, and the measures of its texts are joined to the documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpilake.llm.bpe import byte_letters
from kpilake.llm.shared import stored, whole_text

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
BLOCK_CHARACTERS = 1 << 21
WORDS_AT_ONCE = 1000
# Where byte-level tokenizers part a text before they encode it.
BYTE_LEVEL_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

# Arrays of integers, kept as bytes. words: the words of all texts in a row, text_words of each; a and b: the ids
# of the block's distinct words in a row, word_a and word_b of each.
PARTS = ["text_words", "words", "a", "word_a", "b", "word_b"]
BLOCK_DDL = f"block long, keys array<string>, {', '.join(f'{p} binary' for p in PARTS)}, pairs array<long>, n_docs array<long>"


class Tokenizers:
    """A byte-level tokenizer (a) and a sentence-piece one (b) with the bytes of each of their tokens."""

    def __init__(self, a_file: str, b_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
        self.a.encode_special_tokens = True  # their names in a text are ordinary text
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        names = {number: name for name, number in self.a.get_vocab().items()}
        special = set(self.a.get_added_tokens_decoder())
        self.a_bytes = [
            names[i].encode() if i in special else bytes(byte_of[c] for c in names.get(i, "")) for i in range(max(names) + 1)
        ]
        self.b_bytes = [
            bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        # The same vocabulary in a library that reads long texts several times faster.
        ranks = {name: i for i, name in enumerate(self.a_bytes) if name and i not in special}
        self.a_fast = Encoding("a", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.a_size, self.b_size = (np.array([len(x) for x in each]) for each in (self.a_bytes, self.b_bytes))

    def encode(self, words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """Ids of ' ' + each word in a row and their number per word, by a and by b, and whether both give the word again."""
        code, whole = [[], [], [], []], []
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at : at + WORDS_AT_ONCE]
            found = self._encode_joined(part)
            if found is None:
                found, good = self._encode_each(part)
            else:
                good = [True] * len(part)
            whole += good
            for values, more in zip(code, found):
                values.append(more)
        return [np.concatenate([np.empty(0, np.int32), *values]) for values in code], np.array(whole, bool)

    def _encode_joined(self, words: list[str]) -> list[np.ndarray] | None:
        """The words encoded as one text; None if the tokens don't give it again or don't end where words do."""
        text = " ".join(words)
        data = f" {text}".encode()
        ends, code = np.cumsum([len(word.encode()) + 1 for word in words]), []
        encoded = self.a_fast.encode_ordinary(f" {text}"), self.b.encode(text)
        for ids, names, size in zip(encoded, (self.a_bytes, self.b_bytes), (self.a_size, self.b_size)):
            if b"".join(map(names.__getitem__, ids)) != data:
                return None
            ids = np.array(ids, np.int32)
            token_ends = np.cumsum(size[ids])
            last = np.searchsorted(token_ends, ends)
            if (token_ends[last] != ends).any():
                return None
            code += [ids, np.diff(last, prepend=-1).astype(np.int32)]
        return code

    def _encode_each(self, words: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """The words encoded one by one; those that the tokens don't give again get none."""
        good, a, b = [], [], []
        for word in words:
            data = f" {word}".encode()
            x, y = self.a.encode(f" {word}", add_special_tokens=False).ids, self.b.encode(word)
            good.append(b"".join([self.a_bytes[i] for i in x]) == data == b"".join([self.b_bytes[i] for i in y]))
            a.append(x if good[-1] else [])
            b.append(y if good[-1] else [])
        code = [[i for ids in a for i in ids], list(map(len, a)), [i for ids in b for i in ids], list(map(len, b))]
        return [np.array(values, np.int32) for values in code], good


@lru_cache(maxsize=2)
def tokenizers(a_file: str, b_file: str) -> Tokenizers:
    return Tokenizers(a_file, b_file)


def packed(values: np.ndarray) -> bytes:
    """32-bit integers with all their lowest bytes first, then the next and so on, which compresses well."""
    return np.ascontiguousarray(values.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, in a row."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Links:
    """Overlapping tokens of words that lie in a row, as encoded by both tokenizers."""

    def __init__(self, known: Tokenizers, a: np.ndarray, word_a: np.ndarray, b: np.ndarray, word_b: np.ndarray) -> None:
        self.a, self.b = a, b
        self.a_end, self.b_end = np.cumsum(known.a_size[a]), np.cumsum(known.b_size[b])
        first = np.searchsorted(self.b_end, self.a_end - known.a_size[a], "right")
        sizes = np.searchsorted(self.b_end, self.a_end, "left") + 1 - first
        of_a = np.repeat(np.arange(len(a)), sizes)
        codes = a[of_a].astype(np.int64) << 32 | b[_expand(first, sizes)]
        self.word_a, self.word_b = word_a, word_b
        self.a_word = np.repeat(np.arange(len(word_a)), word_a)
        self.per_word = np.bincount(self.a_word[of_a], minlength=len(word_a))
        #: The distinct pairs, and the place among them of every link, word by word.
        self.pairs, self.link_pair = np.unique(codes, return_inverse=True)

    def groups(self) -> tuple[np.ndarray, list[str]]:
        """Per word the number of groups and the groups as text, each with a closing semicolon.

        A group ends where tokens of both end: ``a1,a2|b1;`` has the ids of a, then those of b.
        """
        common = np.intersect1d(self.a_end, self.b_end, assume_unique=True)
        parts, order = [], []
        for side, ids, ends, close in ((0, self.a, self.a_end, "|"), (1, self.b, self.b_end, ";")):
            last = np.isin(ends, common, assume_unique=True)
            parts += [f"{i}{close if closing else ','}" for i, closing in zip(ids.tolist(), last.tolist())]
            order.append(2 * np.searchsorted(common, ends, "left") + side)
        sorted_parts = [parts[i] for i in np.argsort(np.concatenate(order), kind="stable").tolist()]
        ends = np.cumsum(self.word_a + self.word_b).tolist()
        per_word = np.bincount(self.a_word[np.isin(self.a_end, common, assume_unique=True)], minlength=len(self.word_a))
        return per_word, ["".join(sorted_parts[start:end]) for start, end in zip([0, *ends], ends)]


def _block(known: Tokenizers, texts: list[str], keys: list[str], copies: list[int]) -> dict:
    """A row of blocks: texts tokenised, without those whose tokens don't give the text again."""
    index: dict[str, int] = {}
    placed = [[index.setdefault(word, len(index)) for word in BETWEEN_WORDS.split(text)] for text in texts]
    words = sorted(index, key=lambda word: word != word.strip())  # those with white space at an end can't be joined to others
    order = np.array([index[word] for word in words], np.int32)
    new_place = np.empty_like(order)
    new_place[order] = np.arange(len(order))
    code, whole = known.encode(words)
    text_words = np.array(list(map(len, placed)), np.int32)
    numbers = new_place[np.fromiter((word for words in placed for word in words), np.int32, text_words.sum())]
    if not whole.all():
        good = np.bincount(np.repeat(np.arange(len(texts)), text_words), ~whole[numbers], len(texts)) == 0
        numbers, text_words = numbers[np.repeat(good, text_words)], text_words[good]
        keys, copies = ([x for x, ok in zip(each, good) if ok] for each in (keys, copies))
    row = dict(zip(PARTS, [text_words, numbers, *code]))
    links = Links(known, row["a"], row["word_a"], row["b"], row["word_b"])

    # A pair counts once for each text that has it, times the documents that have the text.
    text_of = np.repeat(np.arange(len(text_words)), text_words)
    text_of, word = np.divmod(np.unique(text_of * len(index) + numbers), max(len(index), 1))
    sizes = links.per_word[word]
    pair = links.link_pair[_expand((np.cumsum(links.per_word) - links.per_word)[word], sizes)]
    text_of, pair = np.divmod(np.unique(np.repeat(text_of, sizes) * len(links.pairs) + pair), max(len(links.pairs), 1))
    n_docs = np.zeros(len(links.pairs), np.int64)
    np.add.at(n_docs, pair, np.array(copies, np.int64)[text_of])
    return {name: packed(values) for name, values in row.items()} | {"keys": keys, "pairs": links.pairs, "n_docs": n_docs}


def tokenized_blocks(texts: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Blocks of the distinct ``texts`` (key, text, copies)."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = tokenizers(a_file, b_file), TaskContext.get().partitionId() << 32
        held: list[tuple] = []
        size = 0

        def block() -> pa.RecordBatch:
            keys, whole, copies = map(list, zip(*held))
            row = {"block": number} | _block(known, whole, keys, copies)
            columns = [pa.array([row[name]], kind) for name, kind in zip(names, kinds)]
            return pa.RecordBatch.from_arrays(columns, names)

        names = ["block", "keys", *PARTS, "pairs", "n_docs"]
        kinds = [pa.int64(), pa.list_(pa.string()), *[pa.binary()] * len(PARTS), pa.list_(pa.int64()), pa.list_(pa.int64())]
        for batch in batches:
            for key, text, copies in zip(*batch.columns):
                held.append((key.as_py(), text.as_py(), copies.as_py()))
                size += len(held[-1][1])
                if size >= BLOCK_CHARACTERS:
                    yield block()
                    number, size, held = number + 1, 0, []
        if held:
            yield block()

    return texts.select("key", "text", "copies").mapInArrow(blocks, BLOCK_DDL)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(pair, n_docs, best) per linked pair of ids: the documents that hold it, and if no pair of its a-id has more.

    ``pair`` is the a-id times 2^32 plus the b-id.
    """
    each = blocks.select(F.explode(F.arrays_zip("pairs", "n_docs")).alias("p")).select("p.*")
    counts = each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("n_docs").alias("n_docs"))
    counts = stored(counts, "pair-counts")
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n_docs").alias("most"))  # a row per a-id
    return counts.join(highest, F.shiftright("pair", 32) == F.col("a")).select(
        "pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best")
    )


def _measured(known: Tokenizers, row: dict[str, pa.Scalar]) -> pa.RecordBatch:
    """The measures and groups of a block's texts, given the counts of its pairs."""
    part = {name: unpacked(row[name].as_py()) for name in PARTS}
    links = Links(known, part["a"], part["word_a"], part["b"], part["word_b"])
    order = np.argsort(row["pair"].values.to_numpy())
    n_docs = row["n_docs"].values.to_numpy()[order][links.link_pair]
    best = row["best"].values.to_numpy(zero_copy_only=False)[order][links.link_pair]
    n_groups, groups = links.groups()
    bounds = np.concatenate([[0], np.cumsum(links.per_word)])
    sums = [np.concatenate([[0], np.cumsum(x, dtype=np.int64)]) for x in (best, n_docs)]
    per_word = np.stack([part["word_a"], part["word_b"], n_groups, links.per_word, *[np.diff(x[bounds]) for x in sums]], axis=1)
    ends = np.cumsum(part["text_words"])
    words, starts = part["words"], ends - part["text_words"]
    totals = np.add.reduceat(per_word[words], starts, axis=0, dtype=np.int64) if len(starts) else per_word[:0]
    said = ["".join([groups[i] for i in words[a:b].tolist()])[:-1] for a, b in zip(starts.tolist(), ends.tolist())]
    columns = [row["keys"].values, *map(pa.array, np.ascontiguousarray(totals.T)), pa.array(said, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["key", *MEASURES, "groups"])


def align_texts(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """The alignment of every distinct text that both tokenizers can give back: its ``key``, ``MEASURES`` and ``groups``.

    ``groups`` has the ids between places where tokens of both end, as ``a1,a2|b1;a3|b2,b3``. n_links counts pairs of
    overlapping tokens; n_best those whose a-id has no pair in more documents, and count_sum adds up the documents of each.
    Null and empty texts have no row.
    """
    texts = docs.where(F.length(whole_text()) > 0).groupBy(whole_text().alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    blocks = stored(tokenized_blocks(texts.withColumn("key", F.sha2("text", 256)), a_file, b_file), "token-blocks")
    asked = blocks.select("block", F.explode("pairs").alias("pair"))
    answers = asked.join(pair_counts(blocks), "pair").groupBy("block").agg(
        F.collect_list(F.struct("pair", "n_docs", "best")).alias("known")
    )
    answered = blocks.drop("pairs", "n_docs").join(answers, "block").select(
        "keys", *PARTS, "known.pair", "known.n_docs", "known.best"
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizers(a_file, b_file)
        for batch in batches:
            for at in range(batch.num_rows):
                yield _measured(known, {name: batch.column(name)[at] for name in batch.schema.names})

    return answered.mapInArrow(measure, f"key string, {', '.join(f'{m} long' for m in MEASURES)}, groups string")


def join_to_documents(docs: DataFrame, aligned: DataFrame) -> DataFrame:
    """``doc_id`` of every row of ``docs`` with the columns of its text's row in ``aligned`` but ``key``.

    Documents whose text has no row get 0, or '' in columns of text. Repeated rows stay.
    """
    keys = docs.select("doc_id", F.sha2(whole_text(), 256).alias("key"))
    found = keys.join(aligned, "key", "left").drop("key")
    return found.fillna(0, [c for c in aligned.columns if c != "key"]).fillna("", [c for c in aligned.columns if c != "key"])
