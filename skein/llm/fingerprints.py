"""Document fingerprints from the words that matter (I-Match), as native Spark expressions.

The lexicon holds each word within a band of inverse document frequency: not so common that every text has it,
not so rare that it may be a slip. A fingerprint is a list of hashes, one for each of ``SUBSETS`` random subsets
of the lexicon; each covers the sorted distinct words that a text has in that subset. Texts that share most of
their words agree in most subsets.

Subsets thin out with the number of lexicon words in a text, by halves, so that each holds about one of them: a text
with no more of them than there are subsets keeps all. A fingerprint keeps two neighbouring rates, so that texts of somewhat different length still compare.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBSETS = 128
#: Least inverse document frequency of a word, as the natural logarithm of documents over documents with it.
LEAST_IDF = 2.0
#: Least number of documents that must have a word.
LEAST_DOCUMENTS = 2

#: Least share of documents that must have a word, so that the lexicon stays small however many there are.
LEAST_SHARE = 1e-4
#: The lexicon is kept as a bitmap with one of this many places for each word, 512 KiB. A few other words share a place.
PLACES = 1 << 22

_BITS = SUBSETS.bit_length() - 1


def distinct_words(text: Column) -> Column:
    """Hashes of the distinct words of a text, in lower case."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_remove(F.array_distinct(F.transform(found, lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def _place(word: Column) -> Column:
    return F.pmod(word, F.lit(PLACES)).cast("int")


def fit_lexicon(docs: DataFrame, text: str = "text") -> DataFrame:
    """The words within the band, counted over all documents: one row with their bitmap, as ``bits``."""
    total = docs.count()
    counts = docs.select(F.explode(distinct_words(F.col(f"`{text}`"))).alias("word")).groupBy("word").count()
    known = counts.where(F.col("count").between(max(LEAST_DOCUMENTS, total * LEAST_SHARE), total / math.exp(LEAST_IDF))).select(_place(F.col("word")).alias("place"))
    longs = known.groupBy(F.shiftright("place", 6).cast("long").alias("id")).agg(F.expr("bit_or(shiftleft(1L, place & 63))").alias("bits"))
    every = docs.sparkSession.range(PLACES // 64).join(longs, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    return every.agg(F.sort_array(F.collect_list(F.struct("id", "bits"))).alias("all")).select(F.col("all.bits").alias("bits")).checkpoint()


def _thin(words: Column) -> Column:
    """The thinning rate's power and the words left at that rate."""
    power = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(F.size(words), F.lit(1)) / SUBSETS))).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), power) - 1
    # inside a lambda the rate is found once, not for every word
    rate = F.array(F.struct(power.alias("power"), mask.alias("mask")))
    return F.transform(rate, lambda r: F.struct(r["power"].alias("power"), F.filter(words, lambda w: w.bitwiseAND(r["mask"]) == 0).alias("words")))[0]


def with_known(docs: DataFrame, lexicon: DataFrame, texts: dict[str, Column]) -> DataFrame:
    """Add the lexicon words of each text, thinned out by their number, under new names.

    A text without any keeps all its words, so that only equal texts look alike by having none.
    """

    def known(found: Column) -> Column:
        of_lexicon = F.filter(found["words"], lambda w: F.getbit(F.get(found["bits"], F.shiftright(_place(w), 6)), _place(w).bitwiseAND(63)) == 1)
        return F.transform(F.array(of_lexicon), lambda own: F.sort_array(F.when(F.size(own) > 0, own).otherwise(found["words"])))[0]

    # inside lambdas, words are found once
    words = {name: F.transform(F.array(F.struct(distinct_words(text).alias("words"), F.col("_lexicon").alias("bits"))), known)[0] for name, text in texts.items()}
    thinned = {name: F.transform(F.array(found), _thin)[0] for name, found in words.items()}
    return docs.withColumn("_lexicon", lexicon.scalar()).withColumns(thinned).drop("_lexicon")


def digest(column: str) -> Column:
    """The fingerprint that belongs to known words: the thinning rate's power, a colon and 32 bits of hash for each subset
    that has words, behind the two digits that name the subset; then the same for the next rate."""
    # The top bits of a word choose its subset, so in sorted words each subset is one run; the low bits choose the rate.
    done = "concat_ws(' ', a.out, concat(hex(a.subset), hex(a.hash & 4294967295)))"
    hashes = f"""aggregate({{words}}, named_struct('subset', bigint(null), 'hash', 0L, 'out', string(null)), (a, w) ->
        if(a.subset = {SUBSETS} + shiftrightunsigned(w, {64 - _BITS}), named_struct('subset', a.subset, 'hash', xxhash64(a.hash, w), 'out', a.out),
            named_struct('subset', {SUBSETS} + shiftrightunsigned(w, {64 - _BITS}), 'hash', xxhash64(w), 'out', {done})), a -> {done})"""
    rarer = f"filter({column}.words, w -> (w & (shiftleft(2L, {column}.power) - 1)) = 0)"
    rates = [(f"{column}.power", f"{column}.words"), (f"{column}.power + 1", rarer)]
    return F.concat_ws(" | ", *[F.expr(f"concat({power}, ':', {hashes.format(words=words)})") for power, words in rates])


def fingerprint(docs: DataFrame, lexicon: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add the fingerprints of one or more text columns; ``texts`` maps these to new names. All other columns stay."""
    names = {f"_words_{name}": F.col(f"`{text}`") for text, name in texts.items()}
    return with_known(docs, lexicon, names).withColumns({name: digest(f"_words_{name}") for name in texts.values()}).drop(*names)


def likeness(a: str, b: str) -> Column:
    """Share of equal subsets, from 0 to 1, among those where either fingerprint has words.

    Equal fingerprints have 1. Texts whose numbers of lexicon words are too far apart for a common rate have 0.
    """
    hashes = "array_remove(split(split_part({0}, ':', 2), ' '), '')"
    return F.expr(
        f"""case when `{a}` = `{b}` then 1.0d else coalesce(array_max(flatten(transform(split(`{a}`, ' [|] '), x ->
        transform(filter(split(`{b}`, ' [|] '), y -> split_part(x, ':', 1) = split_part(y, ':', 1)), y ->
        transform(array(named_struct('x', {hashes.format("x")}, 'y', {hashes.format("y")})), s -> try_divide(
            double(size(array_intersect(s.x, s.y))),
            size(array_union(transform(s.x, h -> left(h, 2)), transform(s.y, h -> left(h, 2))))))[0])))), 0.0d) end"""
    )
