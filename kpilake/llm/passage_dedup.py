"""Removal of repeated passages of words with suffix automata.

A word goes when a window of 50 words (by default) around it also occurs in a document of smaller doc_id. Passages that
could repeat are brought together by anchor, which takes the place of sending every automaton to every document: a
task builds the automaton of the earlier documents' passages and streams the next document's words through it. The
matching statistic, the length of the longest known word sequence that ends at a word, tells which windows occurred.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpilake.llm.repeats import Tokens, removed_mask, repeated_windows, with_covered


class SuffixAutomaton:
    """All word sequences that occur in the texts added so far."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, moves: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the longest sequence of ``state`` followed by ``word``, which is known."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = self._state({}, 0, self.length[last] + 1), last
            while state != -1 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state != -1:
                self.link[new] = self._split(state, word)
            last = new

    def matching_statistics(self, words: list[bytes]) -> Iterator[int]:
        """Per word, the length of the longest known sequence that ends with it."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length


def _words_of(text: bytes) -> Tokens:
    words = text.split()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    # Every byte that isn't ASCII white space belongs to a word, and a word begins where one follows white space.
    data = np.frombuffer(text, np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    return Tokens(hashes, first, first + lengths)


def repeated_runs(passages: Iterator[tuple], window: int) -> Iterator[tuple[int, int, int]]:
    """Runs of windows of one anchor's passages (anchor, doc_id, start, n, text) known from smaller doc_ids."""
    known = SuffixAutomaton()
    for doc_id, own in groupby(passages, key=lambda p: p[1]):
        own = [(start, text.split()) for _, _, start, _, text in own]
        if len(known.next) > 1:
            for start, words in own:
                run = 0
                for i, length in enumerate(known.matching_statistics(words)):
                    if length >= window:
                        run += 1
                    elif run:
                        yield doc_id, start + i - run - window + 1, run
                        run = 0
                if run:
                    yield doc_id, start + len(words) - run - window + 1, run
        for _, words in own:
            known.add(words)


def remove_repeated_passages(docs: DataFrame, window: int = 50, **limits: int) -> DataFrame:
    """(doc_id, kept, n_words, n_removed) per document; ``kept`` are the remaining words, joined by one space.

    Words are runs without ASCII white space, compared as they are, and windows are judged on the texts as given. Null
    text has no words. A document without an id is kept whole and removes nothing elsewhere; rows that repeat a
    doc_id must repeat its text and get the same result.
    """

    def compare(rows: Iterator[tuple]) -> Iterator[tuple[int, int, int]]:
        for _, passages in groupby(rows, key=lambda row: row[0]):
            yield from repeated_runs(passages, window)

    def window_text(text, i):
        words = F.split(F.btrim(text.cast("string"), F.lit(" \t\n\x0b\f\r")), "[ \\t\\n\\x0B\\f\\r]+")
        return F.array_join(F.slice(words, i + 1, window), " ")

    repeats = repeated_windows(docs, _words_of, window, 4, compare, window_text, False, **limits)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, covered in zip(*(c.to_pylist() for c in batch.columns)):
                words = text.encode("utf-8", "surrogatepass").split()
                gone = removed_mask(len(words), covered)
                kept = [w for w, out in zip(words, gone.tolist()) if not out] if covered else words
                rows.append((doc_id, b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), int(gone.sum())))
            if rows:
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
                names = ["doc_id", "kept", "n_words", "n_removed"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return with_covered(docs, repeats, window).mapInArrow(remove, "doc_id long, kept string, n_words long, n_removed long")
