"""Finds set phrases: words that stand together far more often than their frequencies explain.

Counting goes up by length. A phrase can only be frequent if all shorter phrases in it are, so each pass leaves out what
holds a rare one: first rare words, then rare pairs. What is frequent goes to the tasks as bitmaps of ``BITS`` hashed places.
Their size is fixed, and a false hit costs a count that is dropped later, never a result.

The counts are then kept in two orders, by how phrases start and by how they end. Sorted merges of these streams give the
counts of what stands left and right of each cut, and of the phrases that extend another by a word.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.spelling import lower_ascii

NO_LANGUAGE = "und"
#: Places in the bitmap of frequent phrases: 4 MiB.
BITS = 1 << 25
#: A task counts this many different words, or the phrases in this many words in a row, before it passes counts on.
HELD_WORDS, HELD_TEXT = 400_000, 3_000_000

_BREAK = re.compile(r"[.,;:!?\x0a-\x0d]+")
_BLOCK = 1 << 15  # bits in one of Spark's bitmaps


def _words(text: str | None) -> Iterator[str]:
    """Words in lower case (A to Z only), with a line feed for each punctuation mark or line end."""
    return filter(None, _BREAK.sub(" \n ", lower_ascii(text or "")).replace("\t", " ").split(" "))


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of words in (lang, text): (lang, phrase, n). The empty phrase has the number of all words."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter[str]] = defaultdict(Counter)

        def table() -> pd.DataFrame:
            for own in held.values():
                own.pop("\n", None)
                own[""] = own.total()
            rows = [(lang, word, n) for lang, own in held.items() for word, n in own.items()]
            held.clear()
            return pd.DataFrame(rows, columns=["lang", "phrase", "n"]).astype({"n": "int64"})

        for batch in batches:
            for lang, text in zip(batch["lang"].array, batch["text"].array, strict=True):
                held[lang].update(_words(text))
                if sum(map(len, held.values())) >= HELD_WORDS:
                    yield table()
        yield table()

    return docs.mapInPandas(counted, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _has(bitmap: np.ndarray, places: np.ndarray | int) -> np.ndarray | bool:
    return (bitmap[places >> 3] >> (places & 7) & 1).astype(bool)


class _Numbers(dict):
    """A stretch of one language's text, as the numbers of its words; rare words and line feeds are 0."""

    def __init__(self, lang: str, frequent: np.ndarray):
        self._seed, self._frequent = zlib.crc32(f"{lang}\t".encode()), frequent
        self.words, self.codes, self.text = [""], array("Q", [0]), array("i")
        self["\n"] = 0

    def __missing__(self, word: str) -> int:
        code = zlib.crc32(word.encode(), self._seed)
        self[word] = number = len(self.words) if _has(self._frequent, code % BITS) else 0
        if number:
            self.words.append(word)
            self.codes.append(code)
        return number

    def pair_codes(self, pairs: np.ndarray) -> np.ndarray:
        """A 48-bit hash of each pair of words, the same in every task."""
        codes = np.array(self.codes, np.uint64)
        mixed = codes[pairs >> 32] * np.uint64(0x9E3779B97F4A7C15) ^ codes[pairs & 0xFFFFFFFF] * np.uint64(0xC2B2AE3D27D4EB4F)
        return (mixed >> np.uint64(16)).astype(np.int64)

    def phrases(self, longest: int, frequent: np.ndarray) -> Iterator[tuple[list[str], np.ndarray]]:
        """Phrases of each length with their counts.

        Each place has the number of the phrase that starts there. Two neighbours overlap in a phrase one word longer, so
        sorting pairs of numbers finds and counts all of the next length.
        """
        at, texts, last = np.frombuffer(self.text, np.int32), self.words, self.words
        for size in range(2, longest + 1):
            places, pairs = _pairs(at)
            if size == 2:
                kept = _has(frequent, self.pair_codes(pairs) % BITS)
                places, pairs = places[kept], pairs[kept]
            pairs, own, counts = np.unique(pairs, return_inverse=True, return_counts=True)
            ends = [last[k] for k in (pairs & 0xFFFFFFFF).tolist()]
            texts = [f"{texts[k]} {end}" for k, end in zip((pairs >> 32).tolist(), ends, strict=True)]
            yield texts, counts
            at = np.zeros(len(at), np.int32)
            at[places] = own + 1
            texts, last = ["", *texts], ["", *ends]


def _pairs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where two phrases start one after the other, and both numbers in one."""
    places = np.flatnonzero((at[:-1] > 0) & (at[1:] > 0))
    return places, at[places].astype(np.int64) << 32 | at[places + 1]


def _stretches(batches: Iterator[pd.DataFrame], frequent: bytes) -> Iterator[tuple[str, _Numbers]]:
    """All of a task's texts by language, ``HELD_TEXT`` words at a time."""
    bitmap, held = np.frombuffer(frequent, np.uint8), {}
    for batch in batches:
        for lang, text in zip(batch["lang"].array, batch["text"].array, strict=True):
            own = held.get(lang) or held.setdefault(lang, _Numbers(lang, bitmap))
            own.text.extend(map(own.__getitem__, _words(text)))
            own.text.append(0)
            if sum(len(x.text) for x in held.values()) >= HELD_TEXT:
                yield from held.items()
                held.clear()
    yield from held.items()


def count_pairs(docs: DataFrame, words: bytes) -> DataFrame:
    """Occurrences of two words in a row, both in the bitmap ``words``, by their hash: (code, n)."""
    sent = docs.sparkSession.sparkContext.broadcast(words)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, own in _stretches(batches, sent.value):
            codes, counts = np.unique(own.pair_codes(_pairs(np.frombuffer(own.text, np.int32))[1]), return_counts=True)
            yield pd.DataFrame({"code": codes, "n": counts})

    return docs.mapInPandas(counted, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, longest: int, words: bytes, pairs: bytes) -> DataFrame:
    """Occurrences of phrases of 2 to ``longest`` words in (lang, text): (lang, phrase, n).

    Phrases never cross punctuation or line ends. Those with a word or a pair of words outside the bitmaps are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent = np.frombuffer(sent.value[1], np.uint8)
        for lang, own in _stretches(batches, sent.value[0]):
            for texts, counts in own.phrases(longest, frequent):
                yield pd.DataFrame({"lang": lang, "phrase": texts, "n": counts}, dtype=object).astype({"n": "int64"})

    return docs.mapInPandas(counted, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def bitmap_of(df: DataFrame, code: Column) -> bytes:
    """The places of all codes, as ``BITS`` bits."""
    place = code % BITS
    places = df.select((place / _BLOCK).cast("int").alias("block"), (place % _BLOCK).alias("bit"))
    out = bytearray(BITS // 8)
    for r in places.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():  # BITS / _BLOCK rows at most
        out[r["block"] * _BLOCK // 8 : (r["block"] + 1) * _BLOCK // 8] = r["bits"]
    return bytes(out)


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least_count: int = 100, longest: int = 5) -> DataFrame:
    """All phrases of up to ``longest`` words with ``least_count`` occurrences in a language: (lang, phrase, n).

    The empty phrase has the language's number of words. Words are in lower case (A to Z only); a null language is ``und``.
    """
    source = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(f"`{text}`").alias("text"))
    enough = (F.col("n") >= least_count) | (F.col("phrase") == "")
    words = count_words(source).where(enough).checkpoint()
    known = bitmap_of(words, F.crc32(F.concat_ws("\t", "lang", "phrase").cast("binary")))
    pairs = bitmap_of(count_pairs(source, known).where(F.col("n") >= least_count), F.col("code"))
    return words.unionByName(count_phrases(source, longest, known, pairs).where(enough)).checkpoint()


def best_phrases(counts: DataFrame, top: int = 2000, cover: int = 100) -> DataFrame:
    """Each language's ``top`` phrases by how far they exceed chance: (lang, rank, phrase, a, l, r, n, score).

    A phrase of a occurrences scores floor(1000 a n / (l r)) at its weakest cut, which parts it into words that occur l and
    r times; n is the language's number of words. Phrases within a longer one that occurs at least ``cover`` percent as
    often are left out. Ties go to the more frequent phrase, then to the first in byte order.
    """
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.expr("array_join(slice(words, 1, k), ' ')").alias("start"),
        F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("end"),
    )
    lefts = counts.select("lang", F.col("phrase").alias("start"), F.col("n").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("end"), F.col("n").alias("r"))
    cuts = cuts.join(lefts.hint("merge"), ["lang", "start"]).join(rights.hint("merge"), ["lang", "end"])
    # one more word can only make a phrase rarer, so the next longer phrases tell for all
    longer = phrases.where(F.size("words") > 2).select("lang", "a", F.explode(F.expr("array(slice(words, 1, size(words) - 1), slice(words, 2, size(words)))")).alias("part"))
    longer = longer.groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = cuts.join(longer.hint("merge"), ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {cover} * a")
    # the sizes of a few languages meet many phrases: both sides are dealt out
    deals = 32
    sizes = counts.where("phrase = ''").select("lang", F.col("n"), F.explode(F.sequence(F.lit(0), F.lit(deals - 1))).alias("deal"))
    dealt = kept.withColumn("deal", F.pmod(F.xxhash64("phrase"), F.lit(deals)).cast("int")).join(sizes, ["lang", "deal"])
    exact = "cast(1000 as decimal(4, 0)) * cast(a as decimal(19, 0)) * cast(n as decimal(19, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    weakest = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r", "n", "a")).alias("cut")
    scored = dealt.groupBy("lang", "phrase").agg(weakest).select("lang", "phrase", "cut.*")
    ranked = scored
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(deals))], ["lang"]):  # the best of each deal come first
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
