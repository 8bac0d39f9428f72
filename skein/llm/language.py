"""A bidirectional gated recurrent network over bytes, in numpy, that tells the language of texts.

One network reads a text's bytes forwards, one backwards. At every byte their two states together give each
language a probability; the mean over all bytes of the text is the document's. Texts are read in windows of ``WINDOW``
bytes, each from a blank state, so thousands of windows move on together and a long text costs no more a byte than a
short one.

The network learns by backpropagation through time on the driver, from a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATES, WINDOW = 8, 128
#: Windows that are read together; longer texts take several rounds.
TOGETHER = 2048
#: The network learns from this many texts of each language at most, and from this many stretches of each.
TEXTS_PER_LANGUAGE, STRETCHES = 500, 2
STEPS, BATCH, RATE = 300, 128, 0.02
UNKNOWN = "und"

_PAD = 256
_LETTER = regex.compile(r"\p{L}")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Reader:
    """Gated units that read in one direction: weights from bytes [3 gates * states, byte] and from the last state."""

    byte: np.ndarray
    last: np.ndarray

    @classmethod
    def new(cls, r: np.random.Generator) -> Reader:
        byte = r.normal(0, 0.3, (3 * STATES, _PAD + 1)).astype(np.float32)
        byte[STATES : 2 * STATES, _PAD] = 40  # padding leaves the state as it is
        return cls(byte, r.normal(0, STATES**-0.5, (3 * STATES, STATES)).astype(np.float32))

    def read(self, codes: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
        """The state after each row of codes [place, window]; ``keep`` collects what learning needs."""
        h = np.zeros((STATES, codes.shape[1]), np.float32)
        for row in codes:
            a, u = self.byte.take(row, axis=1), self.last @ h
            gates = _sigmoid(a[: 2 * STATES] + u[: 2 * STATES])
            reset, stay = gates[:STATES], gates[STATES:]
            new = np.tanh(a[2 * STATES :] + reset * u[2 * STATES :])
            if keep is not None:
                keep.append((h, reset, stay, new, u[2 * STATES :]))
            h = new + stay * (h - new)
            yield h

    def learn(self, codes: np.ndarray, keep: list, back: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weights from those of the states, through time."""
        d_last, inputs, dh = np.zeros_like(self.last), [None] * len(codes), 0
        for t in range(len(codes) - 1, -1, -1):
            h, reset, stay, new, u = keep[t]
            dh = dh + back[t]
            d_new = dh * (1 - stay) * (1 - new * new)
            d_stay = dh * (h - new) * stay * (1 - stay)
            d_reset = d_new * u * reset * (1 - reset)
            inputs[t] = np.concatenate([d_reset, d_stay, d_new])
            d_u = np.concatenate([d_reset, d_stay, d_new * reset])
            d_last += d_u @ h.T
            dh = dh * stay + self.last.T @ d_u
        flat, each = codes.ravel(), np.stack(inputs, 1).reshape(3 * STATES, -1)
        d_byte = np.stack([np.bincount(flat, g, _PAD + 1) for g in each]).astype(np.float32)
        d_byte[:, _PAD] = 0
        return d_byte, d_last


@dataclass
class LanguageNetwork:
    """Both readers, and the weights from their states to the languages."""

    languages: list[str]
    ahead: Reader
    behind: Reader
    out: np.ndarray
    bias: np.ndarray = field(default=None)

    @classmethod
    def new(cls, languages: list[str], seed: int = 5) -> LanguageNetwork:
        r = np.random.default_rng(seed)
        out = r.normal(0, 0.3, (2, len(languages), STATES)).astype(np.float32)
        return cls(languages, Reader.new(r), Reader.new(r), out, np.zeros((len(languages), 1), np.float32))

    def label(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each language at each place: [place, language, window]."""
        found = np.empty((len(codes), len(self.languages), codes.shape[1]), np.float32)
        for t, h in enumerate(self.ahead.read(codes)):
            found[t] = self.out[0] @ h + self.bias
        for t, h in enumerate(self.behind.read(codes[::-1])):
            found[-1 - t] += self.out[1] @ h
        return _softmax(found)

    def pool(self, texts: list[str]) -> np.ndarray:
        """Mean probability of each language over all bytes of each text; texts must not be empty."""
        total, sizes = np.zeros((len(texts), len(self.languages))), np.ones(len(texts))
        held, owner, count = [], [], 0

        def add() -> None:
            codes = np.ascontiguousarray(np.concatenate(held).T)
            found = (self.label(codes) * (codes != _PAD)[:, None]).sum(0)
            np.add.at(total, np.concatenate(owner), found.T)

        for k, text in enumerate(texts):
            data = np.frombuffer(text.encode(), np.uint8)
            sizes[k] = len(data)
            for at in range(0, len(data), WINDOW * TOGETHER):
                part = _windows(data[at : at + WINDOW * TOGETHER])
                held.append(part)
                owner.append(np.full(len(part), k))
                count += len(part)
                if count >= TOGETHER:
                    add()
                    held, owner, count = [], [], 0
        if held:
            add()
        return total / sizes[:, None]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _windows(data: np.ndarray) -> np.ndarray:
    """Bytes in rows of one window each; the last is filled up with padding."""
    rows = -(-len(data) // WINDOW)
    codes = np.full(rows * WINDOW, _PAD, np.int16)
    codes[: len(data)] = data
    return codes.reshape(rows, WINDOW)


def fit_network(stretches: list[tuple[str, str]], seed: int = 5) -> LanguageNetwork:
    """Fit on (language, text) pairs with adaptive steps. Every language weighs the same."""
    languages = sorted({lang for lang, _ in stretches})
    net, r = LanguageNetwork.new(languages, seed), np.random.default_rng(seed)
    codes = [_windows(np.frombuffer(text.encode(), np.uint8)[:WINDOW]) for _, text in stretches]
    own = [np.array([k for k, (lang, _) in enumerate(stretches) if lang == name]) for name in languages]
    params = [net.ahead.byte, net.ahead.last, net.behind.byte, net.behind.last, net.out, net.bias]
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, STEPS + 1):
        want = r.integers(0, len(languages), BATCH)
        batch = np.ascontiguousarray(np.concatenate([codes[r.choice(own[y])] for y in want]).T)
        keep = [], []
        ahead, behind = list(net.ahead.read(batch, keep[0])), list(net.behind.read(batch[::-1], keep[1]))
        error = _softmax(np.stack([net.out[0] @ a + net.out[1] @ b + net.bias for a, b in zip(ahead, behind[::-1], strict=True)]))
        error[:, want, np.arange(BATCH)] -= 1
        error *= (batch != _PAD)[:, None] / max(1, (batch != _PAD).sum())
        d_out = np.stack([sum(e @ h.T for e, h in zip(error, hs, strict=True)) for hs in (ahead, behind[::-1])])
        grads = [
            *net.ahead.learn(batch, keep[0], [net.out[0].T @ e for e in error]),
            *net.behind.learn(batch[::-1], keep[1], [net.out[1].T @ e for e in error[::-1]]),
            d_out,
            error.sum((0, 2))[:, None],
        ]
        rate = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for p, g, (m, v) in zip(params, grads, state, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def fit_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageNetwork:
    """Fit on up to ``TEXTS_PER_LANGUAGE`` texts of each language, drawn by a hash of the id.

    Of each text ``STRETCHES`` stretches from anywhere in it go to the driver, never the whole text. Rows without a
    language or a text are left out. With no rows at all there are no languages, and every text is unknown.
    """
    key = F.xxhash64(F.col(f"`{doc_id}`"), F.length(f"`{text}`"))
    known = docs.where(F.col(f"`{lang}`").isNotNull() & (F.length(f"`{text}`") > 0)).select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text"), key.alias("key"))
    drawn = known.select("lang", "key")
    for group in (["lang", F.pmod("key", F.lit(64))], ["lang"]):  # a common language is thinned out in parts first
        order = F.row_number().over(Window.partitionBy(*group).orderBy("key"))
        drawn = drawn.withColumn("n", order).where(F.col("n") <= TEXTS_PER_LANGUAGE).drop("n")
    drawn = drawn.distinct()
    place = "int(1 + pmod(xxhash64(key, k), greatest(length(text) - {0}, 0) + 1))".format(WINDOW)
    stretches = F.expr(f"transform(sequence(1, {STRETCHES}), k -> substring(text, {place}, {WINDOW}))")
    # a bounded sample: safe to send to every task
    sample = known.join(F.broadcast(drawn), ["lang", "key"]).select("lang", F.explode(stretches).alias("text")).collect()
    rows = sorted((r["lang"], r["text"]) for r in sample)
    return fit_network(rows) if rows else LanguageNetwork.new([])


def predict_languages(docs: DataFrame, network: LanguageNetwork, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language over the whole text.

    A null text and one without any letter get ``und`` and 0. Columns of these two names are replaced; all others stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        net = sent.value
        for texts in batches:
            out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=range(len(texts)))
            told = [k for k, t in enumerate(texts) if t and _LETTER.search(t)]
            if told and net.languages:
                found = net.pool([texts.iloc[k] for k in told])
                best = found.argmax(1)
                out.loc[told, "lang_pred"] = [net.languages[b] for b in best]
                out.loc[told, "score"] = np.clip(found[np.arange(len(told)), best], 0, 1)
            yield out

    found = docs.withColumn("_found", predicted(F.col(f"`{text}`")))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
