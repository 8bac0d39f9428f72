"""A byte-level convolutional network, in numpy, that tells good documents from junk.

Each filter scores every chunk of ``WIDTH`` bytes, ``STEP`` bytes apart, so that chunks overlap and cover the
whole document. A filter is a table with one weight for each byte value at each place in the chunk. The best
chunk of each filter (max-pooling) goes into one logistic output, the probability that the text is good.

The network is fitted on the driver, on a bounded sample of labelled rows, and sent to the tasks that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH, STEP, FILTERS = 12, 4, 16
#: Labelled documents of each class that the network learns from, at most.
SAMPLE_PER_CLASS = 2500
#: Texts of the sample are read in stretches of this many bytes with the document's label; scoring has no such limit.
BLOCK = 1 << 20
EPOCHS, BATCH, RATE, DECAY = 10, 64, 0.01, 1e-4


@dataclass
class ByteNetwork:
    """Filters [place, byte, filter], their biases, output weights and output bias."""

    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float

    @classmethod
    def new(cls, seed: int = 7) -> ByteNetwork:
        r = np.random.default_rng(seed)
        out = np.where(np.arange(FILTERS) % 2, 1.0, -1.0) * 0.5
        return cls(r.normal(0, 0.05, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), out.astype(np.float32), 0.0)

    def pool(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's best activation over all chunks of a text's bytes, and where that chunk starts."""
        best, where = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        for at in range(0, max(1, len(data) - WIDTH + STEP), BLOCK):
            part = data[at : at + BLOCK + WIDTH - STEP]
            n = max(1, -(-(len(part) - WIDTH) // STEP) + 1)
            part = np.pad(part, (0, (n - 1) * STEP + WIDTH - len(part)))
            found = self.filters[0][part[: (n - 1) * STEP + 1 : STEP]]
            for k in range(1, WIDTH):
                found += self.filters[k][part[k : k + (n - 1) * STEP + 1 : STEP]]
            top = found.argmax(0)
            value = found[top, np.arange(FILTERS)]
            where = np.where(value > best, at + top * STEP, where)
            best = np.maximum(best, value)
        return np.maximum(best + self.bias, 0), where

    def score(self, text: str | None) -> float:
        """Probability that a whole text is good. Null counts as empty; empty texts get a score as well."""
        pooled, _ = self.pool(np.frombuffer((text or "").encode(), np.uint8))
        return float(1 / (1 + np.exp(-(pooled @ self.out + self.out_bias))))


def fit_network(texts: list[str | None], labels: list[int], seed: int = 7) -> ByteNetwork:
    """Fit by mini-batch gradient descent with adaptive steps; both classes weigh the same."""
    net, r = ByteNetwork.new(seed), np.random.default_rng(seed)
    data = [np.frombuffer((t or "").encode(), np.uint8) for t in texts]
    y = np.asarray(labels, np.float32)
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-6), 0.5 / max(1 - y.mean(), 1e-6))
    state = [np.zeros_like(p) for p in (net.filters, net.bias, net.out, np.zeros(1, np.float32)) for _ in range(2)]
    steps, places = 0, np.arange(WIDTH)[:, None]
    for _ in range(EPOCHS):
        order = r.permutation(len(data))
        for b in range(0, len(order), BATCH):
            rows = order[b : b + BATCH]
            grads = [np.zeros_like(net.filters), np.zeros_like(net.bias), np.zeros_like(net.out), np.zeros(1, np.float32)]
            for i in rows:
                pooled, where = net.pool(data[i])
                p = 1 / (1 + np.exp(-(pooled @ net.out + net.out_bias)))
                d = (p - y[i]) * weight[i] / len(rows)
                back = np.where(pooled > 0, d * net.out, 0).astype(np.float32)
                at = where[None, :] + places
                chunk = np.where(at < len(data[i]), data[i][np.minimum(at, len(data[i]) - 1)] if len(data[i]) else 0, 0)
                grads[0][places, chunk, np.arange(FILTERS)[None, :]] += back
                grads[1] += back
                grads[2] += d * pooled
                grads[3] += d
            steps += 1
            bias_out = np.array([net.out_bias], np.float32)
            for k, (param, g) in enumerate(zip((net.filters, net.bias, net.out, bias_out), grads, strict=True)):
                g += DECAY * param
                m, v = state[2 * k], state[2 * k + 1]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                param -= RATE * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.99**steps)) + 1e-8)
            net.out_bias = float(bias_out[0])
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> ByteNetwork:
    """Fit on up to ``SAMPLE_PER_CLASS`` documents of each label, 0 or 1; other labels are left out.

    The sample is drawn from the labels, by a hash of the id, before any text is read. With documents of one label
    only, or none, the network has nothing to learn and gives every text the same score.
    """
    marks = labels.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{label}`").cast("int").alias("label"))
    drawn = [marks.where(F.col("label") == kind).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PER_CLASS) for kind in (0, 1)]
    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    # two small samples: safe to send to every task
    sample = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "id").select("id", "text", "label").collect()
    sample.sort(key=lambda r: (r["id"], r["text"] or ""))
    found = [r["label"] for r in sample]
    if len(set(found)) < 2:
        net = ByteNetwork.new()
        net.out[:] = 0
        net.out_bias = 4.0 if found[:1] != [0] else -4.0
        return net
    return fit_network([r["text"] for r in sample], found)


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that each whole text is good. All other columns stay."""
    sent = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        net = sent.value
        for texts in batches:
            yield pd.Series([net.score(t) for t in texts], dtype="float64")

    return docs.withColumn(into, scores(F.col(f"`{text}`")))
