"""Groups spelling variants: counts the words of all texts and finds those one edit apart.

Two words one edit apart share their first half or their last half, halves being those of the shorter word. So each word
goes to the lists of its halves, and no pair is missed. The lists are sorted; last halves are kept in reverse, so that
the words of a list always share their start.

Each word then scans its lists by the banded edit matrix, one row for each letter of the other word. Rows are reused as
far as neighbours in the list share their letters. Where a whole row exceeds one edit, the scan jumps over every word
with the same start.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: A task counts this many different words before it passes their counts on.
HELD_WORDS = 400_000
#: Longer lists are dealt out to several tasks.
LIST_WORDS = 20_000


def lower_ascii(text: str) -> str:
    """Lower-case A to Z only."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Runs of Latin letters in whole texts, in lower case (A to Z only), with their number: (word, n).

    Only words of ``least_length`` letters and ``least_count`` occurrences over all texts are kept. A null text has none.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()

        def table() -> pd.DataFrame:
            long = [(w, n) for w, n in held.items() if len(w) >= least_length]
            held.clear()
            return pd.DataFrame(long, columns=["word", "n"]).astype({"n": "int64"})

        for batch in batches:
            for t in batch["text"].array:
                if t:
                    held.update(RUN.findall(lower_ascii(t)))
                if len(held) >= HELD_WORDS:
                    yield table()
        yield table()

    parts = docs.select(F.col(f"`{text}`").alias("text")).mapInPandas(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def scan(word: str, shared: int, others: list[str], common: list[int]) -> Iterator[int]:
    """Places in a sorted list of words at one edit from ``word``.

    All start with the first ``shared`` letters of ``word``, and are as long or one letter longer. ``common`` has the
    number of letters that each word shares with the one before it.
    """
    size, at, depth = len(word), 0, shared
    asked = word + "\ud800\ud800"  # no text has these
    # after so many letters of the other word: its distance to one letter less, as many and one more of this word
    rows = [(1, 0, 1)] * (size + 2)
    while at < len(others):
        other = others[at]
        end = len(other)
        less, same, more = rows[depth]
        while depth < end:
            letter = other[depth]
            if same or letter != asked[depth]:
                less += depth == 0 or letter != asked[depth - 1]
                if same < less:
                    less = same + 1
                same += letter != asked[depth]
                if more < same:
                    same = more + 1
                if less < same:
                    same = less + 1
                more += letter != asked[depth + 1]
                if same < more:
                    more = same + 1
            depth += 1
            if less > 1 and same > 1 and more > 1:
                at = bisect_left(others, other[:depth] + "\U0010ffff", at + 1)
                break
            rows[depth] = less, same, more
        else:
            if (same if end == size else less) == 1:
                yield at
            at += 1
        if at < len(others):
            depth = common[at]


def _lists(words: DataFrame) -> DataFrame:
    """Each word in the lists of its halves, as a word of its own length and as one a letter longer than another.

    A long list is dealt out in parts. Each part of its words, ``listed``, meets each part of those that ``ask``.
    """
    kinds = "array(struct(true as first, size div 2 as half), struct(false as first, size - size div 2 as half))"
    sizes = F.expr("filter(array(length(word), length(word) - 1), s -> s > 0)")
    each = words.select("word", "n", F.explode(sizes).alias("size")).select("*", F.explode(F.expr(kinds)).alias("kind"))
    rows = each.select("size", "kind.first", "n", F.expr("if(kind.first, word, reverse(word))").alias("word"), "kind.half")
    rows = rows.withColumn("start", F.expr("substring(word, 1, int(half))")).drop("half")
    key = ["size", "first", "start"]
    long = rows.groupBy(*key).count().where(F.col("count") > LIST_WORDS).select(*key, F.ceil(F.col("count") / LIST_WORDS).cast("int").alias("parts"))
    rows = rows.join(long, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", F.expr("int(pmod(xxhash64(word), parts))"))
    blocks = """filter(flatten(transform(sequence(0, parts - 1), x -> array(
        struct(own as part, x as other, true as listed, x = own and length(word) = size as asks),
        struct(x as part, own as other, false as listed, x <> own and length(word) = size as asks)))), b -> b.listed or b.asks)"""
    return rows.select(*key, "word", "n", F.explode(F.expr(blocks)).alias("block")).select(*key, "block.part", "block.other", "word", "n", "block.listed", "block.asks")


def _near(size: int, first: bool, words: list[tuple[str, int, bool, bool]]) -> pd.DataFrame:
    """What one list tells of its words: how many near words each has there, and the most frequent of them.

    A pair that shares both halves counts in the list of the first.
    """
    half = size // 2
    listed = [(word, n) for word, n, of, _ in words if of]
    others = [word for word, _ in listed]
    common = [0, *(len(commonprefix(pair)) for pair in pairwise(others))]
    found: dict[str, list] = {}

    def add(word: str, near: str, n: int) -> None:
        best = found.setdefault(word, [0, 0, ""])
        best[0] += 1
        best[1:] = min(best[1:], [-n, near])

    for word, n, _, asks in words:
        for k in scan(word, half if first else size - half, others, common) if asks else ():
            other, other_n = listed[k]
            own, other = (word, other) if first else (word[::-1], other[::-1])
            if first or own[:half] != other[:half]:
                add(own, other, other_n)
                if len(other) > size:  # a longer word does not ask here
                    add(other, own, n)
    return pd.DataFrame([(w, *best) for w, best in found.items()], columns=["word", "n_near", "rank", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """The words of (word, n) that have others one inserted, deleted or replaced letter away: (word, n_near, near, near_n).

    ``near`` is the most frequent of these; ties go to the smallest in code-point order.
    """
    key = ["size", "first", "start", "part", "other"]

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((row[:5], row[5:]) for batch in batches for row in batch.itertuples(index=False, name=None))
        for (size, first, *_), own in groupby(rows, lambda r: r[0]):
            found = _near(size, first, [r for _, r in own])
            if len(found):
                yield found

    found = _lists(words).repartition(*key).sortWithinPartitions(*key, "word").mapInPandas(scanned, "word string, n_near long, rank long, near string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "near")).alias("best"))
    return best.select("word", "n_near", "best.near", (-F.col("best.rank")).alias("near_n"))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word of (word, n) with the form it is a slip of and the root of its group: (word, form, root, n, n_near, form_n).

    A word's form is its most frequent near word, if that occurs at least ``ratio`` times as often, else null. The root is
    found by following forms to the last; a word without a form is its own. Words must be distinct.
    """
    form = F.col("near_n") >= ratio * F.col("n")
    known = words.select("word", "n").join(near_words(words), "word", "left").select(
        "word", F.when(form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(form, F.col("near_n")).alias("form_n")
    ).checkpoint()
    # each step doubles how far a word looks ahead; counts grow along the way, so it ends
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            break
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
