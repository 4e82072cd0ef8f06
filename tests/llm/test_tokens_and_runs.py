"""Prefix encoding, tokenizer alignment and periodic runs on small made-up texts, against plain versions."""

from __future__ import annotations

import os
import random
import sys
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).parent))
from corpora import frame, invented_texts

from kpilake.llm import alignment, bpe, periodic_runs

FOLDER = os.environ["TOKENIZER_DIR"]
WORD, BYTE, PIECE = (os.path.join(FOLDER, name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made up to hold white space of all kinds, letters that change length with case, special names and broken-up words.
ODD = [
    "It's. DON'T, i'm!", "É. été, İ. ΟΔΟΣ.", "a\tb\x85c. 3,a. a  b   c \n\n d ", "x<|endoftext|>, <|ENDOFTEXT|> <s>", "\0 a\r\nb", " lead",
    "日本語 テスト 🙂🙂 ​x", "x▁y", "a ▁", "hahahahahaha aaaaaaaaaa", "\x1c a \x1f b\xa0 c", "<0x0A> <unk>", "ﬁ é",
]


def test_encoding_equals_merging_by_rank(spark):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 25))) for letters in ("ab", "the", "hai", "0123.", "aeinrst") for _ in range(400)]
    rows = [*invented_texts(2), *[(2000 + i, text, "s") for i, text in enumerate([*ODD, " ".join(words)])], (None, "no id", "s")]
    found = bpe.encode_texts(frame(spark, rows), WORD)
    assert found.columns == [*frame(spark, []).columns, "ids", "decoded"]
    plain = Tokenizer.from_file(WORD)
    for row in found.collect():
        ids = plain.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, plain.decode(ids, skip_special_tokens=False))
    assert bpe.encode_texts(frame(spark, []), WORD).collect() == []


def test_automaton_finds_every_string_that_ends():
    rng = random.Random(2)
    strings = {"".join(rng.choices("ab", k=rng.randint(1, 6))): n for n in range(40)}
    automaton = bpe.SuffixAutomaton(strings)
    text, state, matched = "".join(rng.choices("ab", k=300)), 0, 0
    for end, letter in enumerate(text, 1):
        while letter not in automaton.next[state]:
            state = automaton.link[state]
            matched = automaton.length[state]
        state, matched = automaton.next[state][letter], matched + 1
        found = [value for size, value in automaton.ending[state] if size <= matched]
        assert found == [strings[text[end - n : end]] for n in range(6, 0, -1) if n <= end and text[end - n : end] in strings]


def aligned(text: str, known: alignment.Tokenizers) -> list[tuple[list[int], list[int]]] | None:
    """Groups of a whole text, by its tokens' places one by one; None if the tokens don't give it again."""
    a, b = known.a.encode(f" {text}", add_special_tokens=False).ids, known.b.encode(text)
    data = [[known.a_bytes[i] for i in a], [known.b_bytes[i] for i in b]]
    if not text or any(b"".join(x) != f" {text}".encode() for x in data):
        return None
    groups, at, place = [([], [])], [0, 0], [0, 0]
    while at[0] < len(a) or at[1] < len(b):
        side = int(place[1] < place[0] or at[0] == len(a))
        groups[-1][side].append((a, b)[side][at[side]])
        place[side] += len(data[side][at[side]])
        at[side] += 1
        if place[0] == place[1] and (at[0] < len(a) or at[1] < len(b)):
            groups.append(([], []))
    return groups


@pytest.mark.parametrize("characters", [300, alignment.BLOCK_CHARACTERS])
def test_alignment_of_two_tokenizers(spark, monkeypatch, characters):
    known = alignment.Tokenizers(BYTE, PIECE)
    rows = [*invented_texts(3), *[(2000 + i, text, "s") for i, text in enumerate(ODD)], (None, "no id", "s"), (2000, ODD[0], "s")]
    docs = frame(spark, rows)
    monkeypatch.setattr(alignment, "BLOCK_CHARACTERS", characters)
    found = alignment.join_to_documents(docs, alignment.align_texts(docs, BYTE, PIECE)).collect()

    groups, links, held = {}, {}, Counter()
    for _, text, _ in rows:
        groups[text] = aligned(text or "", known)
        pairs = []
        for a, b in groups[text] or []:
            ends = [np.cumsum([len(size[i]) for i in ids]) for ids, size in ((a, known.a_bytes), (b, known.b_bytes))]
            spans = [[(end - len(size[i]), end, i) for i, end in zip(ids, e)] for ids, size, e in zip((a, b), (known.a_bytes, known.b_bytes), ends)]
            pairs += [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        links[text] = pairs
        held.update(set(pairs))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    want = []
    for i, text, _ in rows:
        g, pairs = groups[text] or [], links[text]
        said = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in g)
        best = sum(held[pair] == most[pair[0]] for pair in pairs)
        want.append((i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(pairs), best, sum(held[p] for p in pairs), said))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_alignment_of_no_documents(spark):
    docs = frame(spark, [(1, None, "s"), (2, "", "s")])
    found = alignment.join_to_documents(docs, alignment.align_texts(docs, BYTE, PIECE)).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]
    assert alignment.join_to_documents(docs.limit(0), alignment.align_texts(docs.limit(0), BYTE, PIECE)).collect() == []


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: list[tuple[int, int, int]] = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end + period - at
            inside = any(s <= at and at + size <= s + n and period % p == 0 for s, n, p in found)
            if end > at and size >= max(6, 4 * period) and not inside:
                found.append((at, size, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_of_words(spark):
    rng, texts = random.Random(4), []
    for _ in range(400):
        words: list[str] = []
        while len(words) < rng.randint(0, 60):
            block = [rng.choice("abé,x"[: rng.choice((2, 3, 5))]) for _ in range(rng.randint(1, 7))]
            words += block * rng.choice((1, 1, 4, 5, 7)) + block[: rng.randint(0, len(block))]
        texts.append(" \n".join(words))
    docs = frame(spark, [*enumerate_rows(texts), (None, "a " * 9, "s"), (900, None, "s"), (901, " ", "s"), (902, "long text " * 60_000, "s")])
    for row in periodic_runs.find_runs(docs).collect():
        words = (row.text or "").split()
        runs = plain_runs(words) if row.doc_id != 902 else [(0, 120_000, 2)]
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in again)
    assert periodic_runs.find_runs(docs.limit(0)).collect() == []


def test_runs_in_whole_sequences():
    """Trees find the same runs where a text isn't parted first."""
    rng = random.Random(5)
    for _ in range(300):
        words = [rng.randrange(3) for _ in range(rng.randint(1, 8))] * rng.randint(1, 6) + [rng.randrange(3) for _ in range(9)]
        assert [tuple(run) for run in periodic_runs._runs_in(np.array(words)).tolist()] == plain_runs(words)


def enumerate_rows(texts: list[str]) -> list[tuple]:
    return [(i, text, "s") for i, text in enumerate(texts)]
