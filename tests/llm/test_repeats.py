"""Removal of repeated bytes and passages against looking every window up in a dictionary."""

from __future__ import annotations

import hashlib
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))
from corpora import frame, invented_texts

from kpilake.llm.byte_dedup import remove_repeated_bytes
from kpilake.llm.passage_dedup import SuffixAutomaton, remove_repeated_passages


def expected_bytes(rows, window):
    first, out = {}, {}
    texts = sorted((i, (t or "").encode()) for i, t, _ in rows)
    for i, data in texts:
        for at in range(len(data) - window + 1):
            first.setdefault(data[at : at + window], (i, at))
    for i, data in texts:
        gone = [False] * len(data)
        for at in range(len(data) - window + 1):
            if first[data[at : at + window]] != (i, at):
                gone[at : at + window] = [True] * window
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def expected_words(rows, window):
    first, out = {}, {}
    texts = sorted((i, (t or "").encode().split()) for i, t, _ in rows)
    for i, words in texts:
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at : at + window]), i)
    for i, words in texts:
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] != i:
                gone[at : at + window] = [True] * window
        out[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


@pytest.mark.parametrize(("seed", "limits"), [(0, {}), (1, {}), (2, {"largest_group": 2})])
def test_repeated_bytes(spark, seed, limits):
    rows = invented_texts(seed)
    found = remove_repeated_bytes(frame(spark, rows), 100, **limits).collect()
    mine = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found}
    assert len(found) == len(rows)
    assert mine == expected_bytes(rows, 100)


@pytest.mark.parametrize(("seed", "limits"), [(0, {}), (1, {}), (2, {"largest_group": 2})])
def test_repeated_passages(spark, seed, limits):
    rows = invented_texts(seed)
    found = remove_repeated_passages(frame(spark, rows), 50, **limits).collect()
    mine = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found}
    assert len(found) == len(rows)
    assert mine == expected_words(rows, 50)


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    text = "one two three " * 60
    docs = frame(spark, [(None, text, "s"), (4, text[3:], "s"), (4, text[3:], "s"), (9, text[3:], "s")])
    for remove in (remove_repeated_bytes, remove_repeated_passages):
        found = sorted((r.doc_id is None, r.doc_id or 0, r.n_removed) for r in remove(docs).collect())
        assert found[-1] == (True, 0, 0)
        assert found[0] == found[1]
        assert found[2][2] > 500 if remove is remove_repeated_bytes else found[2][2] == 179
        assert remove(docs.limit(0)).collect() == []


def test_automaton_matches_longest_known_sequence():
    known = SuffixAutomaton()
    texts = [b"a b a b c", b"b c a a", b"c c b a b a"]
    for text in texts:
        known.add(text.split())
    streamed = b"a b a a c c b a b c a x b".split()
    lengths = list(known.matching_statistics(streamed))
    for i, length in enumerate(lengths):
        ends = [k for k in range(i + 2) if any(b" " + b" ".join(streamed[i + 1 - k : i + 1]) + b" " in b" " + t + b" " for t in texts) or not k]
        assert length == max(ends)
