"""A byte-level convolutional network that scores documents for quality.

The text's UTF-8 bytes are cut into overlapping chunks that cover all of it.
Learned filters slide over each chunk and keep their highest response there; a
small layer turns those into chunk features, whose maximum and mean over the
document give one probability.  Text that repeats itself excites few filters
in a chunk, so the lack of a response is as telling as its presence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODE = 8         # numbers that stand for one byte
STEP = 4         # bytes between neighbouring filter positions; a filter spans two steps
HALF = 128       # half a chunk: neighbouring chunks share one half
FILTERS = 48
HIDDEN = 24
SPOTS = HALF // STEP
PIECE_HALVES = 1 << 11
BATCH_BYTES = 1 << 18
TRAINING_BYTES = 1 << 18


def _byte_codes() -> np.ndarray:
    """Fixed random codes of the 256 bytes, with zeros for padding."""
    codes = np.random.default_rng(7).normal(size=(256, CODE)).astype(np.float32)
    kinds = [b" \n\t", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)),
             bytes(range(128, 256))]
    codes[:, :len(kinds)] *= 0.5
    for k, members in enumerate(kinds):
        codes[list(members), k] += 2
    codes[0] = 0
    return codes / np.float32(np.sqrt(CODE * 2))


@dataclass
class Network:
    """The weights; ``forward`` also returns what training needs."""

    filters: np.ndarray
    mix: np.ndarray
    mix_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        return cls(draw(2 * STEP * CODE, FILTERS), draw(FILTERS, HIDDEN),
                   np.zeros(HIDDEN, np.float32), draw(2 * HIDDEN, 1)[:, 0],
                   np.zeros(1, np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.mix, self.mix_bias, self.out, self.out_bias]

    def forward(self, texts: list[bytes]) -> tuple[np.ndarray, dict]:
        halves = np.array([-(-(len(t) + STEP) // HALF) for t in texts])
        ends = np.cumsum(halves)
        raw = np.zeros(int(ends[-1]) * HALF, np.uint8)
        for text, first in zip(texts, ((ends - halves) * HALF).tolist()):
            raw[first:first + len(text)] = np.frombuffer(text, np.uint8)
        coded = _CODES.take(raw, axis=0).reshape(-1, STEP * CODE)
        after = np.concatenate([coded[1:], np.zeros((1, STEP * CODE), np.float32)])
        after[ends * SPOTS - 1] = 0  # no filter reaches into the next text
        response = coded @ self.filters[:STEP * CODE] + after @ self.filters[STEP * CODE:]
        response = response.reshape(-1, SPOTS, FILTERS)
        best = response.max(axis=1)
        # A chunk is two neighbouring halves of one text; a short text is one half.
        chunks = np.maximum(halves - 1, 1)
        chunk_ends = np.cumsum(chunks)
        left = np.arange(chunk_ends[-1]) + np.repeat(ends - halves - chunk_ends + chunks, chunks)
        right = left + np.repeat((halves > 1).astype(int), chunks)
        pooled = np.maximum(best[left], best[right])
        hidden = np.maximum(pooled @ self.mix + self.mix_bias, 0)
        first = chunk_ends - chunks
        top = np.maximum.reduceat(hidden, first)
        mean = np.add.reduceat(hidden, first) / chunks[:, None].astype(np.float32)
        logits = np.concatenate([top, mean], 1) @ self.out + self.out_bias
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30))), {
            "coded": coded, "after": after, "response": response, "best": best, "left": left, "right": right,
            "pooled": pooled, "hidden": hidden, "top": top, "mean": mean, "chunks": chunks}

    def score_long(self, text: bytes) -> float:
        """The score of one text, read in pieces, so that its length takes no memory."""
        halves = -(-(len(text) + STEP) // HALF)
        top, total, last = np.zeros(HIDDEN, np.float32), np.zeros(HIDDEN), None
        for first in range(0, halves, PIECE_HALVES):
            count = min(PIECE_HALVES, halves - first)
            # One more step, for the filters that begin at the piece's last one.
            raw = text[first * HALF:(first + count) * HALF + STEP].ljust(count * HALF + STEP, b"\0")
            coded = _CODES.take(np.frombuffer(raw, np.uint8), axis=0).reshape(-1, STEP * CODE)
            response = coded[:-1] @ self.filters[:STEP * CODE] + coded[1:] @ self.filters[STEP * CODE:]
            best = response.reshape(count, SPOTS, FILTERS).max(axis=1)
            if last is not None:
                best = np.concatenate([last, best])
            last = best[-1:]
            pooled = np.maximum(best[:-1], best[1:]) if halves > 1 else best
            hidden = np.maximum(pooled @ self.mix + self.mix_bias, 0)
            top = np.maximum(top, hidden.max(axis=0, initial=0))
            total += hidden.sum(axis=0)
        logit = float(np.concatenate([top, total / max(halves - 1, 1)]) @ self.out + self.out_bias[0])
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def gradients(self, error: np.ndarray, seen: dict) -> list[np.ndarray]:
        """Gradients of ``weights()``; ``error`` is score minus target, per text."""
        owner = np.repeat(np.arange(len(error)), seen["chunks"])
        d_text = error[:, None] * self.out
        hidden, top = seen["hidden"], seen["top"]
        d_hidden = (d_text[owner, :HIDDEN] * (hidden == top[owner])
                    + d_text[owner, HIDDEN:] / seen["chunks"][owner, None]) * (hidden > 0)
        d_pooled = d_hidden @ self.mix.T
        from_left = seen["best"][seen["left"]] >= seen["best"][seen["right"]]
        d_best = np.zeros_like(seen["best"])
        np.add.at(d_best, seen["left"], d_pooled * from_left)
        np.add.at(d_best, seen["right"], d_pooled * ~from_left)
        spot = seen["response"].argmax(axis=1) + np.arange(len(d_best))[:, None] * SPOTS
        d_filters = np.concatenate([np.einsum("hf,hfc->cf", d_best, seen[part][spot])
                                    for part in ("coded", "after")])
        return [d_filters, seen["pooled"].T @ d_hidden, d_hidden.sum(0),
                np.concatenate([top, seen["mean"]], 1).T @ error, error.sum(keepdims=True)]


_CODES = _byte_codes()


def fit(texts: list[bytes], good: np.ndarray, epochs: int = 6, batch: int = 64,
        rate: float = 0.004, seed: int = 1) -> Network:
    """Train on texts and their labels (1 good, 0 bad) with Adam.

    Both labels must occur.  Texts of similar length share a batch.
    """
    if len(set(good.tolist())) < 2:
        raise ValueError("training needs documents of both labels")
    network, rng = Network.fresh(seed), np.random.default_rng(seed)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights()]
    batches, size = [[]], 0
    for i in np.argsort([len(t) for t in texts], kind="stable").tolist():
        size += len(texts[i])
        if len(batches[-1]) == batch or batches[-1] and size > TRAINING_BYTES:
            batches.append([])
            size = len(texts[i])
        batches[-1].append(i)
    step, steps = 0, epochs * len(batches)
    for _ in range(epochs):
        for rows in (batches[i] for i in rng.permutation(len(batches))):
            step += 1
            score, seen = network.forward([texts[i] for i in rows])
            error = ((score - good[rows]) / len(rows)).astype(np.float32)
            speed = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for w, g, (m, v) in zip(network.weights(), network.gradients(error, seen), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= (speed * m / (np.sqrt(v) + 1e-7)).astype(np.float32)
    return network


def training_rows(docs: DataFrame, labels: DataFrame, rows: int, longest: int) -> pd.DataFrame:
    """At most ``rows`` labelled texts of at most ``longest`` bytes, chosen by a hash of the id."""
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").cast("int").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "good").limit(rows))
    # The chosen rows are at most ``rows`` pairs of numbers.
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .where(F.octet_length("text") <= longest)
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "good")
            .toPandas().sort_values(["doc_id", "text"]))


def train_classifier(docs: DataFrame, labels: DataFrame, rows: int = 6000,
                     longest: int = 50_000, **how) -> Network:
    """Fit a network on a bounded sample of the labelled documents.

    If the sample has one label only, every text gets that label; without any
    labelled document, every text scores one half.
    """
    sample = training_rows(docs, labels, rows, longest)
    if sample["good"].nunique() < 2:
        network = Network.fresh(0)
        network.out[:] = 0
        network.out_bias[:] = 30 * (2 * sample["good"].mean() - 1) if len(sample) else 0
        return network
    return fit([t.encode() for t in sample["text"]], sample["good"].to_numpy(), **how)


def score_documents(docs: DataFrame, network: Network, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` to every row.

    The whole text is scored; a null text counts as empty.  Columns of those
    names in ``docs`` are replaced.
    """

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            scores = np.empty(len(series))
            held, size, first = [], 0, 0
            for i, text in enumerate(series):
                raw = (text or "").encode("utf-8", "replace")
                if held and size + len(raw) > BATCH_BYTES:
                    scores[first:i] = network.forward(held)[0]
                    held, size, first = [], 0, i
                if len(raw) > BATCH_BYTES:
                    scores[i], first = network.score_long(raw), i + 1
                else:
                    held.append(raw)
                    size += len(raw)
            if held:
                scores[first:] = network.forward(held)[0]
            yield pd.Series(scores)

    scored = docs.withColumn("score", score(F.col("text").cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
