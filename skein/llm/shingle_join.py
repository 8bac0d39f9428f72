"""Exact similarity join of documents on their word shingles, by partitioning the universe of shingles.

Two sets with Jaccard similarity t or more differ in at most H shingles, where H follows from the smaller set's
size. Shingles are hashed into more than H segments, the same for all sets of a size band, so the two sets
agree in one segment at least. Each set is indexed by what it has in each segment, and one segment also by its
one-deletion neighbourhood, so that sets agree there up to one shingle; this counts as one segment more.

A set need not look others up by all of these, only by H + 1. It chooses by cost: what most others share, such as a
segment that holds nothing but a common heading, is left out. Costs are counted over the whole table.

Equal sets are one class from the start. Classes that look each other up form families, by size band; each family's
sets are compared exactly, by whole 64-bit shingles. Chains of chance meetings can make a family large, so a large one is
first rid of the sets that share too little with all of its others together. What stays is dealt out as blocks of bounded
size, with a few of the family's sets in every block. Within a block, documents known to be connected are not compared again, so a group
of near copies costs a few passes, and only links that connect something new leave the task. What a large family has
outside its largest group then meets all of the family. So the texts of near copies are sent once, not once a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.phrases import BITS, bitmap_of
from skein.operators.graph import component_stars
from skein.session import checkpoint_root

#: Sizes in a band differ by up to this factor.
BAND_RATIO = 1.5
#: Segments beyond H + 1, so that costly ones can be left out: a share of H, and some that make up for a passage that
#: many documents have, which is as long in short ones.
SPARE, SPARE_LEAST = 0.1, 24
#: Sets of a family that one task compares at a time come from one or two blocks of this size on average.
BLOCK_SETS = 512
#: Sets that all blocks of a large family have in common at first.
COMMON_SETS = 8
#: Rows whose keys or shingles, which take more room than the texts, are held at a time.
HELD_ROWS = 1000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_STEP = 0x5851F42D4C957F2D
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = _mix(np.arange(1, 257, dtype=np.uint64))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2^64."""
    up, down = np.full(size, _STEP, np.uint64), np.full(size, pow(_STEP, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def shingles(text: str | None, words: int = 3) -> np.ndarray:
    """Distinct hashes of a text's word sequences, sorted. A shorter text is one sequence; without words, none.

    A-Z count as a-z; words end at ASCII white space.
    """
    raw = _LOWER[np.frombuffer((text or "").encode(), np.uint8)]
    solid = np.concatenate(([False], ~_BLANK[raw], [False]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(1 << max(16, len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * up[: len(raw)], out=sums[1:])
    hashes = _mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _ODD[3])
    k = min(words, len(hashes))
    n = len(hashes) - k + 1
    out = np.full(n, k, np.uint64)
    for i in range(k):
        out = _mix(out * _ODD[4] + hashes[i : i + n] * _ODD[i % 3])
    return np.unique(out)


class Scheme:
    """How sets of each size band are cut into segments for a similarity of ``percent`` or more."""

    def __init__(self, percent: int):
        self.percent = percent
        self.least = -(-percent // (100 - percent))  # smaller sets link with equal ones only
        self._edges = [self.least]

    def most_apart(self, size: int) -> int:
        """Most shingles by which a set of this size can differ from a linked one that isn't smaller."""
        return size * (100 - self.percent) // self.percent

    def _band(self, size: int) -> int:
        while self._edges[-1] <= size:
            self._edges.append(max(self._edges[-1] + 1, int(self._edges[-1] * BAND_RATIO)))
        return int(np.searchsorted(self._edges, size, "right")) - 1

    def keys(self, found: np.ndarray) -> Iterator[tuple[int, np.ndarray, int, int]]:
        """For each band in which a set can meet others: the band, its keys, how many of them are of the one-deletion
        neighbourhood and come first, and how many segments the set need not look others up by; -1 if it can only be found."""
        size = len(found)
        if size < self.least:
            return
        own = band = self._band(size)
        smallest = -(-size * self.percent // 100)
        value = _mix(found + _ODD[3])
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(value, out=sums[1:])
        while band >= 0 and self._edges[band + 1] - 1 >= smallest:
            needed = self.most_apart(self._edges[band + 1] - 1) + 1
            n = needed + int(needed * SPARE) + SPARE_LEAST
            part = (((found >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)).astype(np.int64)
            counts = np.bincount(part, minlength=n)
            ends = np.cumsum(counts)
            inside = sums[ends] - sums[ends - counts]
            salt = _mix(np.uint64(band << 32) + np.arange(n, dtype=np.uint64))
            near = _mix((inside[0] - value[: counts[0]]) ^ salt[0])
            # the smaller of two sets looks up the larger one, and does so in its own band
            spare = n - self.most_apart(size) - 1 + bool(counts[0]) if band == own else -1
            yield band, np.concatenate((near, _mix(inside ^ salt))).view(np.int64), len(near), spare
            band -= 1


def link_sets(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which ``percent`` similarity connects, compared exactly."""
    order = sorted(range(len(sets)), key=lambda k: (len(sets[k]), ids[k]))
    sizes = np.array([len(sets[k]) for k in order])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    values, number = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    group, done = np.arange(len(order)), np.zeros(len(order), bool)
    own, links = np.zeros(len(values), bool), []
    common = np.bincount(number, minlength=len(values)) > 1
    shared = np.add.reduceat(common[number], starts[:-1]) if len(order) else np.empty(0)
    done |= 100 * shared < percent * sizes  # too little of it occurs in any other set
    if done.all():
        return []
    pivot = int(np.argmax(np.where(done, -1, shared)))
    while True:
        lo = np.searchsorted(sizes * 100, sizes[pivot] * percent, "left")
        hi = np.searchsorted(sizes * percent, sizes[pivot] * 100, "right")
        mine = number[starts[pivot] : starts[pivot + 1]]
        own[mine] = True
        both = np.add.reduceat(own[number[starts[lo] : starts[hi]]].view(np.int8), starts[lo:hi] - starts[lo], dtype=np.int64)
        own[mine] = False
        near = lo + np.flatnonzero(100 * both >= percent * (sizes[pivot] + sizes[lo:hi] - both))
        for g in np.unique(group[near]):
            if g != group[pivot]:
                links.append((ids[order[pivot]], ids[order[int(near[group[near] == g][0])]]))
                group[group == g] = group[pivot]
        done[pivot] = True
        # what lies outside the largest group has yet to be compared with everything; then nothing is missed
        left = np.flatnonzero(~done & (group != np.bincount(group).argmax()))
        if not len(left):
            return links
        pivot = int(left[-1])


def among(ids: DataFrame, column: str) -> Column:
    """Whether a column is one of ``ids``; true for a few others too. Needs no shuffle of the rows that are asked."""

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(BITS))

    sent = ids.sparkSession.sparkContext.broadcast(bitmap_of(ids, place(ids.columns[0])))

    @F.pandas_udf("boolean")
    def found(places: pd.Series) -> pd.Series:
        at = places.to_numpy(np.int64)
        return pd.Series((np.frombuffer(sent.value, np.uint8)[at >> 3] >> (at & 7) & 1).astype(bool))

    return found(place(column))


def _few_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for start in range(0, len(b), HELD_ROWS):
            yield b.iloc[start : start + HELD_ROWS]


def _strangers(sets: DataFrame, percent: int) -> DataFrame:
    """Of (component, content, shingles): sets that link with none, as too little of them occurs in the rest of their family."""
    each = sets.select("component", "content", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    owners = each.groupBy("component", "shingle").agg(F.min("content").alias("content"), F.max("content").alias("last"), F.max("size").alias("size"))
    alone = owners.where("content = last").groupBy("component", "content").agg(F.count("*").alias("alone"), F.max("size").alias("size"))
    return alone.where(f"100 * (size - alone) < {percent} * size").select("component", "content")


def _first_units(family: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each set in a block of its family, and a few sets of a large family in all of its blocks: (doc_id, unit)."""
    own = family.join(blocks, "component").select("id", "component", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
    picks = F.array(*(F.min_by("id", F.xxhash64("id", F.lit(k))) for k in range(COMMON_SETS)))
    common = family.join(blocks.where("blocks > 1"), "component").groupBy("component", "blocks").agg(picks.alias("ids"))
    common = common.select(F.explode("ids").alias("id"), "component", "blocks")
    common = common.select("id", "component", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return own.unionByName(common).select(F.col("id").alias("doc_id"), F.xxhash64("component", "block").alias("unit")).distinct()


def _further_units(family: DataFrame, blocks: DataFrame, stars: DataFrame) -> DataFrame:
    """What lies outside the largest group of a large family, with every block of the family: (doc_id, unit)."""
    grouped = family.join(blocks.where("blocks > 1"), "component").join(stars.select("id", F.col("component").alias("star")), "id", "left")
    grouped = grouped.select("id", "component", "blocks", F.coalesce("star", "id").alias("group"))
    sizes = grouped.groupBy("component", "group").agg(F.count("*").alias("n"))
    largest = F.max_by("group", F.struct("n", "group")).alias("largest")
    largest = sizes.groupBy("component").agg(largest, (F.sum("n") - F.max("n")).alias("others"))
    largest = largest.where("others > 0").withColumn("parts", F.ceil(F.col("others") / BLOCK_SETS).cast("int"))
    dealt = grouped.join(largest, "component").withColumn("deal", F.xxhash64("id"))
    whole = dealt.select("id", "component", F.expr("int(pmod(deal, blocks))").alias("block"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    others = dealt.where("group <> largest").select(
        "id", "component", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), F.expr("int(pmod(deal, parts))").alias("part")
    )
    return whole.unionByName(others).select(F.col("id").alias("doc_id"), F.xxhash64("component", "block", "part").alias("unit")).distinct()


CLASSES = "doc_id long, n_shingles long, content binary, main boolean, name long"
KEYS = "name long, keys array<long>, near int, spare int"
SETS = "component long, content binary, shingles array<long>"


def join_similar(docs: DataFrame, percent: int = 80, words: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Documents link when ``100 * common shingles >= percent * all shingles`` of the two. Documents without words
    link with nothing. Rows that share an id count as one document; rows without an id link with nothing and
    have no component. Other columns are dropped.
    """
    checkpoint_root(docs.sparkSession)

    def features(batches: Iterator[pd.DataFrame], schema: str) -> Iterator[pd.DataFrame]:
        scheme = Scheme(percent)
        for b in _few_rows(batches):
            rows = []
            for i, t in zip(b["doc_id"].array, b["text"], strict=True):
                found = shingles(t, words)
                content = xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None
                bands = list(scheme.keys(found)) or [(0, [], 0, 0)]
                for k, (band, keys, near, spare) in enumerate(bands):
                    name = xxhash.xxh3_64_intdigest(content or b"", band) - (1 << 63)
                    rows.append((i, len(found), content, k == 0, name) if schema == CLASSES else (name, keys, near, spare))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]).astype({"doc_id": "Int64"} if schema == CLASSES else {})

    def whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in _few_rows(batches):
            sets = [shingles(t, words) for t in b["text"]]
            content = [xxhash.xxh3_128_digest(found.tobytes()) for found in sets]
            yield pd.DataFrame({"component": b["component"].array, "content": content, "shingles": [found.view(np.int64) for found in sets]})

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unit, ids, sets = None, [], []
        for b in batches:
            found = []
            for u, i, t in zip(b["unit"], b["doc_id"], b["text"], strict=True):
                if u != unit:
                    found += link_sets(ids, sets, percent) if len(ids) > 1 else []
                    unit, ids, sets = u, [], []
                if len(found_here := shingles(t, words)):
                    ids.append(i)
                    sets.append(found_here)
            yield pd.DataFrame(found, columns=["src", "dst"], dtype="int64")
        if len(ids) > 1:
            yield pd.DataFrame(link_sets(ids, sets, percent), columns=["src", "dst"], dtype="int64")

    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    made = source.mapInPandas(partial(features, schema=CLASSES), CLASSES).checkpoint()
    known = made.where("doc_id is not null and content is not null")
    classes = known.groupBy("content").agg(F.min("doc_id").alias("first"))
    # equal sets go by one short name in a band and so count once; should two sets share it, both are compared
    # what a row is for its set goes in one number: how many segments can be left out, then which one it is of
    place = F.expr("shiftleft(bigint(spare), 32) + greatest(at - near, -1) + 1").alias("place")
    # keys take more room than texts, so they are made again rather than stored; what repeats from row to row comes last
    keyed = source.where("doc_id is not null").mapInPandas(partial(features, schema=KEYS), KEYS)
    keyed = keyed.select("name", "near", "spare", F.posexplode("keys").alias("at", "key")).select("key", place, "name")
    # dealt out once, for the counts and for the join with them; a set has many keys, so none is a large share of all
    keyed = keyed.where("key is not null").repartition("key")
    shared = keyed.groupBy("key").agg(F.min("name").alias("least"), F.max("name").alias("most"), F.count("*").alias("cost"), F.max("place").alias("last"))
    met = keyed.join(shared.where("least < most and last >= 0").drop("most", "last"), "key").checkpoint()
    segment, spare = F.col("place").bitwiseAND(0xFFFFFFFF).alias("segment"), F.shiftright("place", 32).alias("spare")
    costs = met.where("place >= 0").groupBy("name", segment, spare).agg(F.max("cost").alias("cost"))
    dearest = Window.partitionBy("name").orderBy(F.desc("cost"), "segment")
    looks = costs.withColumn("n", F.row_number().over(dearest)).where("n > spare").select("name", "segment")
    looked_up = met.where("place >= 0").select("key", "name", segment).join(looks, ["name", "segment"], "left_semi").select("key").distinct()
    candidates = met.join(looked_up, "key", "left_semi").where("name <> least").select(F.col("name").alias("src"), F.col("least").alias("dst"))
    family = component_stars(candidates)
    family = family.unionByName(family.select(F.col("component").alias("id"), "component").distinct())
    named = known.groupBy("content", "name").agg(F.min("doc_id").alias("first"))
    family = family.join(named, F.col("id") == F.col("name")).select(F.col("first").alias("id"), "component", F.xxhash64("content").alias("content"))
    family = family.checkpoint()
    large = family.groupBy("component").count().where(F.col("count") > BLOCK_SETS).select("component")
    large = family.join(large, "component").select(F.col("id").alias("doc_id"), "component").distinct().checkpoint()
    if not large.isEmpty():
        sets = source.where(among(large, "doc_id")).join(large, "doc_id").select("component", "text").mapInPandas(whole_sets, SETS)
        strangers = _strangers(sets.withColumn("content", F.xxhash64("content")), percent)
        family = family.join(strangers, ["component", "content"], "left_anti").select("id", "component").checkpoint()
    blocks = family.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    texts = source.where(among(family.select("id"), "doc_id"))

    def compared(units: DataFrame) -> DataFrame:
        dealt = texts.join(units, "doc_id").repartition("unit").sortWithinPartitions("unit", "doc_id")
        return dealt.mapInPandas(links, "src long, dst long")

    # rows that share an id are one document, so the classes of their texts are linked
    same = known.where("main").select("doc_id", "content").join(classes, "content")
    several = same.groupBy("doc_id").agg(F.min("first").alias("dst"), F.max("first").alias("last")).where("dst < last")
    twins = same.join(several, "doc_id").select(F.col("first").alias("src"), "dst")
    stars = component_stars(compared(_first_units(family, blocks)).unionByName(twins))
    further = _further_units(family, blocks, stars).checkpoint()
    if not further.isEmpty():
        stars = component_stars(compared(further).unionByName(stars.toDF("src", "dst")))
    stars = stars.select(F.col("id").alias("first"), "component")
    return (
        made.where("main")
        .select("doc_id", "n_shingles", "content")
        .join(classes, "content", "left")
        .join(stars, "first", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id")).alias("component_id"))
    )
