"""Quality classifier: a convolutional network over the bytes of whole documents, in numpy.

Learned filters slide over the bytes four at a time. Their responses are averaged over overlapping chunks of
256 bytes that together cover the document, a hidden layer judges each chunk, every hidden unit keeps its
strongest chunk, and a logistic unit combines them into one probability. A text of any length is therefore
read to its end, and one bad stretch can be enough to reject it.

A byte enters as a fixed vector: its character class and a few signs that tell characters apart. Three more
inputs measure how much of a stretch repeats what stood a few bytes before.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpilake.llm.shared import whole_text

WIDTH, STRIDE, BLOCK = 8, 4, 128  # bytes under a filter, between filters, and in half a chunk
REACH = 32  # repetition is looked for at distances of 2 to this many bytes
PUNCTUATION = b".,;:?!'\"()-"


def _byte_vectors() -> np.ndarray:
    chars = np.arange(256, dtype=np.uint8)
    classes = [
        np.char.islower(chars.view("S1")), np.char.isupper(chars.view("S1")), np.char.isdigit(chars.view("S1")),
        chars == 32, np.isin(chars, (9, 10, 13)), np.isin(chars, list(PUNCTUATION)), chars >= 128,
    ]
    known = np.array(classes, np.float32)
    symbol = (known.sum(axis=0) == 0) & (chars > 32)
    signs = np.random.default_rng(7).choice(np.float32([-0.5, 0.5]), (8, 256))
    vectors = np.vstack([known, symbol[None], signs]).T.astype(np.float32)
    vectors[0] = 0  # padding
    return np.ascontiguousarray(vectors)


BYTE_VECTORS = _byte_vectors()


@dataclass
class Texts:
    """Texts cut into blocks: bytes, how repetitive each block is, and the number of blocks of each text."""

    blocks: np.ndarray
    repeats: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Texts:
        parts, counts = [], []
        for text in texts:
            data = text.encode("utf-8", "surrogatepass").replace(b"\0", b" ")
            n = len(data)
            whole = n // BLOCK * BLOCK
            parts.append(data[:whole])
            if n % BLOCK or not n:  # the last block ends with the text
                parts.append(data[-BLOCK:].ljust(BLOCK, b"\0"))
            counts.append(-(-n // BLOCK) or 1)
        blocks = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, BLOCK)
        return cls(blocks, _repetition(blocks), np.array(counts))


def _repetition(blocks: np.ndarray) -> np.ndarray:
    """Share of a block's bytes equal to those some distance before, at the distance where most are."""
    inner = blocks[:, REACH:]
    best, there = np.zeros(len(blocks), np.uint64), inner != 0
    for lag in range(2, REACH + 1):
        same = (inner == blocks[:, REACH - lag : BLOCK - lag]) & there
        eights = same.view(np.uint64).sum(axis=1)  # eight counts of at most 12, one a byte
        best = np.maximum(best, (eights * np.uint64(0x0101010101010101)) >> np.uint64(56))
    share = best.astype(np.float32) / inner.shape[1]
    return np.stack([share, share**2, share > 0.5], axis=1).astype(np.float32)


class ByteNetwork:
    """The network's weights, its forward pass and one training step."""

    def __init__(self, filters: int = 16, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        inputs, chunk = WIDTH * BYTE_VECTORS.shape[1], filters + 3

        def normal(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * np.sqrt(2 / shape[0])).astype(np.float32)

        self.weights = [
            normal(inputs, filters), np.zeros(filters, np.float32), normal(chunk, hidden) * 2,
            np.full(hidden, 0.1, np.float32), normal(hidden, 1)[:, 0], np.zeros(1, np.float32),
        ]
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        self.steps = 0
        self.tables: list[np.ndarray] | None = None

    def _forward(self, texts: Texts) -> dict[str, Any]:
        filters = self.weights[0]
        # A filter spans two cells of STRIDE bytes: its halves meet each cell once and are added.
        cells = BYTE_VECTORS[texts.blocks].reshape(-1, STRIDE * BYTE_VECTORS.shape[1])
        halves = (cells @ np.hstack(np.split(filters, 2))).reshape(len(texts.blocks), BLOCK // STRIDE, -1)
        response = self._response(halves)
        block = np.concatenate([response.mean(axis=1), texts.repeats], axis=1)
        return locals() | self._judge(block, texts.counts)

    def _response(self, halves: np.ndarray) -> np.ndarray:
        n = halves.shape[2] // 2
        response = halves[:, :-1, :n] + halves[:, 1:, n:]
        response += self.weights[1]
        return np.maximum(response, 0, out=response)

    def _judge(self, block: np.ndarray, counts: np.ndarray) -> dict[str, Any]:
        judge, judge_offset, combine, bias = self.weights[2:]
        first = np.r_[0, np.cumsum(counts)[:-1]]
        after = np.minimum(np.arange(len(block)) + 1, np.repeat(first + counts - 1, counts))
        chunk = (block + block[after]) / 2
        judged = np.maximum(chunk @ judge + judge_offset, 0)
        strongest = np.maximum.reduceat(judged, first, axis=0)
        z = strongest @ combine + bias
        return locals()

    def _pair_tables(self) -> list[np.ndarray]:
        """What each pair of bytes adds to the filters' halves, at the first and the second place of a cell."""
        by_byte = np.hstack(np.split(self.weights[0], 2)).reshape(STRIDE, BYTE_VECTORS.shape[1], -1)
        one = [BYTE_VECTORS @ w for w in by_byte]
        return [(one[i + 1][:, None] + one[i][None]).reshape(1 << 16, -1) for i in (0, 2)]

    def scores(self, texts: list[str], at_once: int = 1 << 17) -> np.ndarray:
        """Probability per text that it is of good quality."""
        out, part, size = [], [], 0
        for text in [*texts, None]:
            if part and (text is None or size > at_once):
                out.append(self._scores_of(part))
                part, size = [], 0
            if text is not None:
                part.append(text)
                size += len(text)
        return np.concatenate(out) if out else np.zeros(0)

    def _scores_of(self, texts: list[str]) -> np.ndarray:
        cut = Texts.of(texts)
        if self.tables is None:
            self.tables = self._pair_tables()
        pairs = cut.blocks.view("<u2")
        halves = self.tables[0][pairs[:, ::2]] + self.tables[1][pairs[:, 1::2]]
        block = np.concatenate([self._response(halves).mean(axis=1), cut.repeats], axis=1)
        z = self._judge(block, cut.counts)["z"].astype(np.float64)
        return np.round(1 / (1 + np.exp(-np.clip(z, -40, 40))), 6)

    def learn(self, texts: Texts, labels: np.ndarray, rate: float) -> float:
        """One Adam step on the mean log loss of ``texts``; returns the loss."""
        f = self._forward(texts)
        p = 1 / (1 + np.exp(-np.clip(f["z"], -40, 40)))
        dz = ((p - labels) / len(labels)).astype(np.float32)
        d_strongest = dz[:, None] * f["combine"]
        # The gradient of a maximum goes to the chunk that gave it; ties share it.
        owner = np.repeat(np.arange(len(labels)), texts.counts)
        won = (f["judged"] == f["strongest"][owner]) & (f["judged"] > 0)
        ties = np.maximum(np.add.reduceat(won, f["first"], axis=0, dtype=np.float32), 1)
        d_judged = won * (d_strongest / ties)[owner]
        d_chunk = d_judged @ f["judge"].T / 2
        d_block = d_chunk.copy()
        np.add.at(d_block, f["after"], d_chunk)
        n_filters = f["filters"].shape[1]
        d_response = (f["response"] > 0) * (d_block[:, None, :n_filters] / f["response"].shape[1])
        d_halves = np.zeros_like(f["halves"])
        d_halves[:, :-1, :n_filters], d_halves[:, 1:, n_filters:] = d_response, d_response
        d_filters = f["cells"].T @ d_halves.reshape(len(f["cells"]), -1)
        gradients = [
            np.vstack(np.split(d_filters, 2, axis=1)), d_response.sum(axis=(0, 1)), f["chunk"].T @ d_judged, d_judged.sum(axis=0),
            f["strongest"].T @ dz, dz.sum(keepdims=True),
        ]
        self.steps, self.tables = self.steps + 1, None
        for w, g, (mean, square) in zip(self.weights, gradients, self.moments):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            scale = np.sqrt(square / (1 - 0.999**self.steps)) + 1e-8
            w -= (rate * mean / (1 - 0.9**self.steps) / scale).astype(np.float32)
        return float(-np.mean(labels * np.log(p + 1e-9) + (1 - labels) * np.log(1 - p + 1e-9)))


def train(texts: list[str], labels: list[int], steps: int = 400, batch: int = 32, seed: int = 0) -> ByteNetwork:
    """Fit the network to labelled texts, going over them as often as ``steps`` batches take."""
    network, rng = ByteNetwork(seed=seed), np.random.default_rng(seed)
    target = np.array(labels, np.float32)
    while texts and network.steps < steps:
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            pick = order[at : at + batch]
            network.learn(Texts.of([texts[i] for i in pick]), target[pick], 0.01 * 0.1 ** (network.steps / steps))
    return network


def fit(docs: DataFrame, labels: DataFrame, sample_size: int = 2000) -> ByteNetwork:
    """Train on at most ``sample_size`` labelled documents, chosen by a hash of their ids.

    The bound keeps the training set in the memory of one process; the texts themselves are used whole. Labels
    other than 0 and 1, null ids and labels without a document are passed over. Without any labelled
    document the network is untrained and scores mean nothing.
    """
    picked = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    rows = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(picked), "doc_id").toArrow()
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")[:sample_size]
    texts, marks = rows["text"].to_pylist(), rows["quality"].to_pylist()
    return train([texts[i] for i in order], [marks[i] for i in order])


def with_scores(docs: DataFrame, network: ByteNetwork, column: str = "score") -> DataFrame:
    """``docs`` with each whole text's probability of good quality; null text counts as empty.

    A column of that name in ``docs`` is replaced.
    """
    network.moments, network.tables = [], None

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.scores(texts.to_pylist()))

    return docs.withColumn(column, score(whole_text()))
