"""Removes passages that other documents already have, by content-defined chunks of lines.

A chunk is a run of lines with ``PASSAGE_WORDS`` words or more and no line to spare. One starts at every line and one
ends at every line, and where its other border lies depends on its own lines alone. So a passage gives the same
chunks wherever it stands and whatever precedes it, and even one of two or three lines is covered whole. A rolling
hash over line hashes names each chunk at no further cost.

Chunks are compared over all documents: by hash first, then byte by byte. The first document that has a chunk, by
id, keeps it; it is cut out of all others. Short repeated lines, such as headings and licence notices, stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that make a run of lines a passage.
PASSAGE_WORDS = 50

_FACTOR, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1
_NO_ID = -(2**63)


def chunks(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, stop and hash of each chunk of a text, without its last line break."""
    if len(text.split()) < PASSAGE_WORDS:
        return
    starts, words, rolled, powers = [0], [0], [0], [1]  # before each line
    for line in text.split("\n"):
        starts.append(starts[-1] + len(line) + 1)
        words.append(words[-1] + len(line.split()))
        rolled.append((rolled[-1] * _FACTOR + xxhash.xxh3_64_intdigest(line)) & _MASK)
        powers.append((powers[-1] * _FACTOR) & _MASK)
    first, last = 0, -1
    for end in range(1, len(starts)):
        if words[end] == words[end - 1]:  # a blank line ends nothing
            continue
        before = first
        while words[end] - words[first + 1] >= PASSAGE_WORDS:
            first += 1
        if words[end] - words[first] < PASSAGE_WORDS:
            continue
        # the shortest run that ends here, and those that start further up and reach no farther than here
        for start in range(before if last >= 0 else 0, first + 1):
            if words[start + 1] > words[start] and (start == first or words[end - 1] - words[start] < PASSAGE_WORDS):
                value = (rolled[end] - rolled[start] * powers[end - start]) & _MASK
                yield starts[start], starts[end] - 1, value - (1 << 63)
        last = end


SPANS = "owner long, doc_id long, start int, stop int, hash long"


def remove_repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut out of each text the chunks that an earlier document, or the same one further up, has too.

    All columns and rows stay; ``removed_chars`` says how much went. Null texts stay null. Rows with the same id and
    text count as one document, and a null id comes first. A text of which nothing is left is ''.
    """

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(o, i, *c) for o, i, t in zip(b["owner"], b["doc_id"], b["text"], strict=True) if t for c in chunks(t)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SPANS.split(", ")])

    def with_text(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [
                (o, i, s["start"], s["stop"], s["hash"], t[s["start"] : s["stop"]])
                for o, i, t, spans in zip(b["_own"], b["_id"], b[text], b["_found"], strict=True)
                for s in spans
            ]
            yield pd.DataFrame(rows, columns=[*(c.split()[0] for c in SPANS.split(", ")), "chunk"])

    @F.pandas_udf("string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, spans in batches:
            out = []
            for t, gone in zip(texts, spans, strict=True):
                if t is not None and gone is not None:
                    kept, at = [], 0
                    for s in gone:
                        if s["start"] > at:
                            kept.append(t[at : s["start"]])
                        at = max(at, s["stop"] + 1)
                    t = ("".join(kept) + t[at:]).removesuffix("\n")
                out.append(t)
            yield pd.Series(out, dtype=object)

    # else a filter on the result would cut every text a second time, by further Python workers that hold texts as well
    cut = cut.asNondeterministic()
    body, key = F.col(f"`{text}`"), F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(_NO_ID))
    owner = F.xxhash64(key, body)
    source = docs.select(owner.alias("owner"), key.alias("doc_id"), body.alias("text"))
    spans = source.mapInPandas(found, SPANS)
    repeated = spans.groupBy("hash").count().where("count > 1").select("hash")
    suspect = spans.join(repeated, "hash", "left_semi").groupBy(F.col("owner").alias("_owner")).agg(
        F.collect_set(F.struct("start", "stop", "hash")).alias("_found")
    )
    # all columns go along, so that the texts are shuffled once for this join and the last one
    owned = docs.withColumn("_own", owner)
    compared = owned.join(suspect, F.col("_own") == F.col("_owner")).withColumn("_id", key)
    compared = compared.mapInPandas(with_text, f"{SPANS}, chunk string")
    place = F.struct("doc_id", "owner", "start", "stop")
    first = compared.groupBy("hash", "chunk").agg(F.min(place).alias("first"))
    # a chunk that reaches into the kept one is part of it
    inside = (F.col("owner") == F.col("first.owner")) & (F.col("start") <= F.col("first.stop"))
    spare = compared.join(first, ["hash", "chunk"]).where(~inside)
    spare = spare.groupBy(F.col("owner").alias("_owner")).agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("_spans"))
    joined = owned.join(spare, F.col("_own") == F.col("_owner"), "left")
    joined = joined.withColumn("_left", cut(body, F.col("_spans")))
    columns = [F.col("_left").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != "removed_chars"]
    return joined.select(*columns, (F.length(body) - F.length("_left")).alias("removed_chars"))
