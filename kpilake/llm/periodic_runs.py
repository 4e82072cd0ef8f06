"""Periodic runs of words: stretches in which a text repeats itself several times in a row.

A run is found from its Lyndon root, the smallest of the rotations of its period. For every word, the longest Lyndon
word that begins there is taken as a possible root, once with the words in their order and once in the reverse order;
every run shows up this way. Extending the root in both directions as far as the text repeats at that distance gives the
run. How far two places of a text go on alike is the depth of the lowest common ancestor of their leaves in the suffix
tree, which a range minimum over the tree's Euler tour gives in constant time; a second tree of the reversed text
answers for the other direction.

Trees are built only for the parts of a text that can hold a run: in a run of four periods or more, every word recurs
within a quarter of the run, so words that don't recur as close as that part the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpilake.llm.shared import whole_text

PERIODS = 4
SHORTEST = 6


class SuffixTree:
    """Suffix tree of a sequence of integers from 0 up, built online from left to right."""

    def __init__(self, text: list[int]) -> None:
        self.n = len(text)
        self.text = text = [*text, max(text, default=0) + 1]  # the end mark parts every suffix from the others
        end = len(text)
        # Per node: where its edge's label begins and ends in the text, its suffix link and its children by first symbol.
        self.start, self.stop, self.children = [0], [0], [{}]
        start, stop, children, link = self.start, self.stop, self.children, [0]

        def node(begin: int, until: int, edges: dict[int, int] | None) -> int:
            start.append(begin)
            stop.append(until)
            children.append(edges)
            link.append(0)
            return len(start) - 1

        at, edge, length, rest = 0, 0, 0, 0
        for i, symbol in enumerate(text):
            rest, waiting = rest + 1, 0
            while rest:
                if not length:
                    edge = i
                child = children[at].get(text[edge])
                if child is None:
                    children[at][text[edge]] = node(i, end, None)
                    made = at
                else:
                    size = stop[child] - start[child]
                    if length >= size:
                        at, edge, length = child, edge + size, length - size
                        continue
                    if text[start[child] + length] == symbol:
                        length += 1
                        if waiting:
                            link[waiting] = at
                        break
                    made = node(start[child], start[child] + length, {symbol: node(i, end, None)})
                    children[at][text[edge]] = made
                    start[child] += length
                    children[made][text[start[child]]] = child
                if waiting:
                    link[waiting] = made
                waiting = made
                rest -= 1
                if at:
                    at = link[at]
                elif length:
                    length, edge = length - 1, i - rest + 1

    def leaves(self, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in lexicographic order, and the depth of the highest node that the Euler tour meets between neighbours.

        ``backwards`` reverses the order of the symbols; a suffix still comes before those that it begins.
        """
        begins, between, mark = [], [], self.text[-1]
        starts, stops, children, whole = self.start, self.stop, self.children, self.n + 1
        stack = [(0, 0, 0)]
        while stack:
            at, depth, highest = stack.pop()
            depth += stops[at] - starts[at]
            edges = children[at]
            if edges is None:
                begins.append(whole - depth)
                between.append(highest)
                continue
            order = sorted(edges, reverse=not backwards)  # the last one pushed comes first
            if mark in edges:
                order.remove(mark)
                order.append(mark)
            first = order.pop()
            for symbol in order:  # the tour comes back here before each of these
                stack.append((edges[symbol], depth, depth))
            stack.append((edges[first], depth, highest))
        return np.array(begins), np.array(between)


class CommonPrefixes:
    """Lengths of the longest common prefixes of any two suffixes, each in constant time."""

    def __init__(self, tree: SuffixTree) -> None:
        order, depths = tree.leaves()
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.lowest = [depths]  # minima over 1, 2, 4, ... neighbours
        width = 1
        while 2 * width <= len(depths):
            self.lowest.append(np.minimum(self.lowest[-1][:-width], self.lowest[-1][width:]))
            width *= 2

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For suffixes that begin at ``a`` and ``b``, which must differ pairwise."""
        first, last = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(last - first)[1] - 1
        found = np.empty(len(first), np.int64)
        for k in np.unique(level):
            here = level == k
            found[here] = np.minimum(self.lowest[k][first[here] + 1], self.lowest[k][last[here] + 1 - (1 << k)])
        return found


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For every place the next one of a smaller value, or the length: there the longest Lyndon word that begins here ends."""
    found, open_places = [len(rank)] * len(rank), []
    for i, value in enumerate(rank):
        while open_places and rank[open_places[-1]] > value:
            found[open_places.pop()] = i
        open_places.append(i)
    return np.array(found)


def _runs_in(words: np.ndarray) -> np.ndarray:
    """Runs (start, length, period) of a part of a text, at least ``PERIODS`` periods and ``SHORTEST`` words long."""
    n, text = len(words), words.tolist()
    tree = SuffixTree(text)
    ahead, back = CommonPrefixes(tree), CommonPrefixes(SuffixTree(text[::-1]))
    found = []
    for backwards in (False, True):
        order, _ = tree.leaves(backwards)
        rank = np.empty(n + 1, np.int64)
        rank[order] = np.arange(n + 1)
        start = np.arange(n)
        root_end = _next_smaller(rank[:n].tolist())
        keep = root_end < n
        start, root_end = start[keep], root_end[keep]
        # Suffix n is the end mark alone, so a place before the text's first word has nothing in common with any other.
        first = start - back(n - start, n - root_end)
        last = root_end + ahead(start, root_end)
        found.append(np.stack([first, last - first, root_end - start], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[(runs[:, 1] >= PERIODS * runs[:, 2]) & (runs[:, 1] >= SHORTEST)]


def _repeating_parts(words: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the parts in which every word recurs within a quarter of the part; no run reaches beyond one."""
    places, part = np.arange(len(words)), np.zeros(len(words), np.int64)
    while len(places):
        sizes = np.bincount(part)
        key = part * (len(words) + 1) + words[places]
        order = np.argsort(key, kind="stable")
        key, apart = key[order], np.full(len(places) + 1, len(words))
        apart[1:-1] = np.where(key[1:] == key[:-1], np.diff(places[order]), len(words))
        nearest = np.empty(len(places), np.int64)
        nearest[order] = np.minimum(apart[1:], apart[:-1])
        kept = (nearest * PERIODS <= sizes[part]) & (sizes[part] >= SHORTEST)
        if kept.all():
            bounds = np.flatnonzero(np.diff(part)) + 1
            return list(zip(places[np.r_[0, bounds]].tolist(), (places[np.r_[bounds - 1, len(places) - 1]] + 1).tolist()))
        places = places[kept]
        part = np.cumsum(np.diff(places, prepend=places[:1]) > 1)
    return []


def runs_of(words: list) -> np.ndarray:
    """The runs of a sequence of words as rows (start, length, period), by start and then period.

    A run is a stretch whose words recur at its smallest period and that can't be extended; it has at least four periods
    and six words.
    """
    known: dict = {}
    numbers = np.array([known.setdefault(word, len(known)) for word in words], np.int64)
    found = [np.empty((0, 3), np.int64)]
    for start, end in _repeating_parts(numbers):
        _, part = np.unique(numbers[start:end], return_inverse=True)
        found.append(_runs_in(part) + [start, 0, 0])
    return np.concatenate(found)


def collapse(words: list, runs: np.ndarray) -> list:
    """``words`` with only the first period of every run."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [word for word, inside in zip(words, np.cumsum(change).tolist()) if not inside]


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the periodic runs of every whole text in ``runs`` and the text without their repeats in ``collapsed``.

    Words are what stands between ASCII white space. ``runs`` is an array of (start, length, period), counted in words
    from 0, in order; ``collapsed`` keeps the first period of each run, words joined by one space. Null text counts as
    empty: no runs and an empty text. Columns of these names are replaced, others pass through; repeated rows stay.
    """
    fields = ("start", "length", "period")

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            runs, collapsed = [], []
            for text in batch:
                words = text.as_py().encode("utf-8", "surrogatepass").split()
                runs.append(runs_of(words))
                collapsed.append(b" ".join(collapse(words, runs[-1])).decode("utf-8", "replace"))
            ends = pa.array(np.cumsum([0, *map(len, runs)], dtype=np.int32))
            rows = pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(np.concatenate(runs).T)], fields)
            found = [pa.ListArray.from_arrays(ends, rows), pa.array(collapsed, pa.string())]
            yield pa.StructArray.from_arrays(found, ["runs", "collapsed"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    rows = docs.select(F.struct(*kept).alias("row"), search(whole_text()).alias("found"))
    return rows.select("row.*", "found.runs", "found.collapsed")
