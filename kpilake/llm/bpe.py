"""Byte-pair encoding by dynamic programming over prefixes, and its decoding.

The encoding of a prefix of a word ends with exactly one token, and cutting that token off leaves the encoding of a
shorter prefix. So it is enough to know the last token of every prefix:

- a suffix automaton of the vocabulary reads the word and gives, after each letter, the tokens that end there;
- of these, the last token is the one that stands beside the last token of the prefix before it: encoding the two
  together must not merge anything across their border;
- following the last tokens back from the end of the word gives its ids.

No merge is ever carried out, and the ids are those that merging by rank gives. Distinct words are encoded once and
remembered up to a bound.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpilake.llm.shared import whole_text
from kpilake.llm.token_store import PLAIN_WORD

END = "\0"  # stands for the end of a word; letters of the vocabulary never are this character


class SuffixAutomaton:
    """All substrings of some strings, and which of the strings end at each place of a text that is read."""

    def __init__(self, strings: dict[str, int]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        for string in strings:
            last = 0
            for letter in string:
                last = self._extend(last, letter)
        own: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for string, value in sorted(strings.items(), key=lambda item: -len(item[0])):
            state = 0
            for letter in string:
                state = self.next[state][letter]
            own[state].append((len(string), value))
        #: Per state the strings that end there as (length, value), longest first.
        self.ending: list[tuple[tuple[int, int], ...]] = [()] * len(own)
        for state in sorted(range(1, len(own)), key=self.length.__getitem__):
            above = self.ending[self.link[state]]
            self.ending[state] = (*own[state], *above) if own[state] else above

    def _state(self, edges: dict[str, int], link: int, length: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, at: int, letter: str) -> int:
        """The state of the string at ``at`` followed by ``letter``, parted from longer ones it shared a state with."""
        target = self.next[at][letter]
        if self.length[target] == self.length[at] + 1:
            return target
        part = self._state(dict(self.next[target]), self.link[target], self.length[at] + 1)
        self.link[target] = part
        while at >= 0 and self.next[at].get(letter) == target:
            self.next[at][letter] = part
            at = self.link[at]
        return part

    def _extend(self, last: int, letter: str) -> int:
        if letter in self.next[last]:
            return self._split(last, letter)
        new, at = self._state({}, 0, self.length[last] + 1), last
        while at >= 0 and letter not in self.next[at]:
            self.next[at][letter] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, letter)
        return new


class PrefixEncoder:
    """Encodes words with a vocabulary whose tokens each come from one merge of two others, or are single letters."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        size = max(vocabulary.values()) + 1
        self.rank, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.merged: dict[tuple[int, int], int] = {}
        self.never = len(merges)
        usable = set(vocabulary.values())
        for rank, (a, b) in enumerate(merges):
            left, right, token = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.rank[token], self.left[token], self.right[token] = rank, left, right
            self.merged[left, right] = rank
        for token in sorted(usable, key=self.rank.__getitem__):
            if self.rank[token] >= 0:
                parts = self.left[token], self.right[token]
                if not usable.issuperset(parts) or not self.stay_apart(*parts, self.rank[token]):
                    usable.discard(token)  # its own text is encoded otherwise, so it never occurs
        self.automaton = SuffixAutomaton({text: token for text, token in vocabulary.items() if token in usable})
        self.beside = lru_cache(1 << 20)(lambda a, b: self.stay_apart(a, b, self.never))

    def stay_apart(self, a: int, b: int, until: int) -> bool:
        """True if encoding the texts of ``a`` and ``b`` together merges nothing across their border before rank ``until``.

        The merges that made the two are undone, latest first, so that all tokens that ever met at the border are seen.
        A merge across it happens if it ranks before the merge that used its left token up, and not after that of the
        right one, since equal merges go from left to right.
        """
        rank, until_a, until_b = self.rank, until, until
        while True:
            across = self.merged.get((a, b), self.never)
            if across < until_a and across <= until_b:
                return False
            if rank[a] > rank[b]:
                until_a, a = rank[a], self.right[a]
            elif rank[b] >= 0:
                until_b, b = rank[b], self.left[b]
            else:
                return True

    def encode(self, word: str) -> list[int]:
        """The ids of ``word``."""
        edges, link, length = self.automaton.next, self.automaton.link, self.automaton.length
        ending, beside = self.automaton.ending, self.beside
        last, size = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        state = matched = 0
        for end, letter in enumerate(word, 1):
            while letter not in edges[state]:
                state = link[state]
                matched = length[state]
            state, matched = edges[state][letter], matched + 1
            for n, token in ending[state]:
                if n <= matched and (n == end or last[end - n] >= 0 and beside(last[end - n], token)):
                    last[end], size[end] = token, n
                    break
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= size[end]
        return ids[::-1]


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: most for their own code, the rest in order."""
    from tokenizers.pre_tokenizers import ByteLevel

    letters = ByteLevel.alphabet()
    others = iter(sorted(letters)[-sum(ord(c) > 255 for c in letters) :])
    return {byte: chr(byte) if chr(byte) in letters else next(others) for byte in range(256)}


class TextEncoder(dict):
    """Texts to ids and back, by a tokenizer file of the ``tokenizers`` library with word ends.

    The library's own rules normalise a text and part it into words; the words are encoded here. Keys are pieces of text
    between blanks, values their ids as little-endian 32-bit integers; at most ``remembered`` are kept.
    """

    def __init__(self, path: str, remembered: int) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.suffix, self.remembered = model["end_of_word_suffix"], remembered
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.encoder = PrefixEncoder(
            {self._marked(text): token for text, token in model["vocab"].items()},
            [(a, self._marked(b)) for a, b in merges],
        )
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        added = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
        self.added, self.parted = added, re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.names = {token: text for text, token in tokenizer.get_vocab().items()}
        self.letters = byte_letters()

    def _marked(self, text: str) -> str:
        return text.removesuffix(self.suffix) + END if text.endswith(self.suffix) else text

    def _ids(self, piece: str) -> list[int]:
        ids: list[int] = []
        for part in self.parted.split(piece) if self.parted else [piece]:
            if part in self.added:
                ids.append(self.added[part])
            elif part:
                for word, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(part)):
                    ids += self.encoder.encode(word + END)
        return ids

    def __missing__(self, piece: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(piece)
        if not plain:
            code = np.array(self._ids(piece), "<u4").tobytes()
        elif plain[2]:
            code = self[plain[1]] + self[plain[2]]
        elif not piece.islower():
            code = self[piece.lower()]
        else:
            spelt = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
            code = np.array(self.encoder.encode(spelt + END), "<u4").tobytes()
        if len(self) < self.remembered:
            self[piece] = code
        return code

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), "<u4")

    def decode(self, ids: list[int]) -> str:
        """The names of the tokens, word ends included, joined by blanks: what the file gives that states no decoder."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def text_encoder(path: str, remembered: int = 500_000) -> TextEncoder:
    """The encoder of the tokenizer file at ``path``, made once in each Python worker."""
    return TextEncoder(path, remembered)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with the token ids of every whole text in ``ids`` and these decoded again in ``decoded``.

    Equals the library's ``encode`` without special tokens of its own and ``decode`` with them. Special tokens spelt out
    in a text are read as such. Null text counts as empty and gives no ids and an empty text. Columns named ``ids`` or
    ``decoded`` are replaced, others pass through; repeated rows stay.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(tokenizer)
        for batch in texts:
            codes = [encoder.encode(text.as_py()) for text in batch]
            ends = np.cumsum([0, *map(len, codes)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(codes).view(np.int32)))
            decoded = pa.array([encoder.decode(code.tolist()) for code in codes], pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("ids", "decoded")]
    rows = docs.select(F.struct(*kept).alias("row"), encode(whole_text()).alias("coded"))
    return rows.select("row.*", "coded.ids", "coded.decoded")
