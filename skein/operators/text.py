"""Dictionary segmentation of unspaced text and token-array stages for classification.

Segmentation rule. A title or body is cut into *pieces*: each maximal run of ASCII
letters and digits (a ``.`` between two digits joins the run) is one piece, and every
other character is a piece of its own. Runs are tokens as they are. Among the other
characters, every substring equal to a dictionary term is a token (overlaps included),
and so is every character no such match covers, except white space, which is dropped.
Tokens are ordered by start, then by length.

Each task builds one automaton of the dictionary and reads every text once, so the work grows with the text, whatever the
size of the dictionary. The dictionary goes to all tasks and has to fit into their memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import ahocorasick
import pandas as pd
from pyspark.ml.feature import CountVectorizer, Word2Vec
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.partitions import map_partitions
from skein.session import checkpoint_root

#: Texts that one task trains word vectors on.
VECTOR_ROWS = 50_000

_RUN = re.compile(r"([A-Za-z0-9]+(?:(?<=[0-9])\.(?=[0-9])[A-Za-z0-9]+)*)")
_ALNUM = re.compile("[A-Za-z0-9]")
# Extra stop words removed from title tokens beside the dictionary's stop terms.
EXTRA_STOP_WORDS = ["None", "NULL", " ", "\t"]
UNIT_TAG = "_QUAN_"
MEDICINE_TAG = "_MED_"
LEADING_NUMBER = r"^[0-9]+(\.[0-9]+)?"


def term_list(lexicon: DataFrame, tag: str | None = None, col: str = "term") -> list[str]:
    """Distinct dictionary terms (optionally of one tag) in order."""
    df = lexicon if tag is None else lexicon.where(F.col("tag") == tag)
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


class Segmenter:
    """Cuts texts into tokens with one automaton of all dictionary terms; terms with ASCII letters or digits never match."""

    def __init__(self, terms: Iterable[str]):
        usable = [t for t in terms if t and not _ALNUM.search(t)]
        self._terms = ahocorasick.Automaton()
        for t in usable:
            self._terms.add_word(t, len(t))
        if usable:
            self._terms.make_automaton()

    def tokens(self, text: str) -> list[str]:
        out: list[str] = []
        for k, part in enumerate(_RUN.split(text)):
            if k % 2:
                out.append(part)
            elif part:
                done = 0
                matches = sorted((end + 1 - size, end + 1) for end, size in self._terms.iter(part)) if len(self._terms) else ()
                for start, end in matches:
                    if start > done:
                        out += [c for c in part[done:start] if not c.isspace()]
                    out.append(part[start:end])
                    done = max(done, end)
                out += [c for c in part[done:] if not c.isspace()]
        return out


def segment(docs: DataFrame, key: str, text: str, lexicon: DataFrame, term: str = "term",
            keep: Sequence[str] = ()) -> DataFrame:
    """``key, *keep, tokens`` for each row of ``docs``. Null text gives no row."""
    terms = docs.sparkSession.sparkContext.broadcast(term_list(lexicon, col=term))
    rows = docs.where(F.col(text).isNotNull()).select(key, *keep, F.col(text).alias("_text"))
    kept = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in (key, *keep))

    def step(cutter: Segmenter, batch: pd.DataFrame) -> pd.DataFrame:
        return batch.drop(columns="_text").assign(tokens=[cutter.tokens(t) for t in batch["_text"]])

    return map_partitions(rows, lambda: Segmenter(terms.value), step, f"{kept}, tokens array<string>")


def word_vectors(docs: DataFrame, **settings) -> Word2Vec:
    """A word-vector estimator for ``docs``: one training partition for each ``VECTOR_ROWS`` texts, whose vectors are averaged."""
    return Word2Vec(inputCol="tokens", outputCol="features", numPartitions=-(-docs.count() // VECTOR_ROWS) or 1, **settings)


def term_counts(docs: DataFrame, into: str) -> CountVectorizer:
    """A term-count estimator for ``docs`` whose vocabulary has room for every term they use."""
    terms = docs.select(F.explode("tokens")).distinct().count()
    return CountVectorizer(inputCol="tokens", outputCol=into, vocabSize=max(terms, 1))


def tag_units(tokens: Column, units: Iterable[str]) -> Column:
    """Drop bare numbers and turn ``<number><unit>`` (or a bare unit) into ``_QUAN_<unit>``."""
    unit_list = sorted(set(units))

    def step(t):
        rest = F.regexp_replace(t, LEADING_NUMBER, "")
        is_unit = rest.isin(unit_list) if unit_list else F.lit(False)
        return F.when(rest == "", F.array().cast("array<string>")).when(is_unit, F.array(F.concat(F.lit(UNIT_TAG), rest))).otherwise(
            F.array(t))

    return F.flatten(F.transform(tokens, step))


def tag_terms(tokens: Column, terms: Iterable[str], tag: str = MEDICINE_TAG) -> Column:
    """Keep every token and insert ``tag`` directly after each token that is one of ``terms``."""
    term_set = sorted(set(terms))
    if not term_set:
        return tokens
    return F.flatten(F.transform(tokens, lambda t: F.when(t.isin(term_set), F.array(t, F.lit(tag))).otherwise(
        F.array(t))))


def prepend_words(tokens: Column, text: Column) -> Column:
    """Put the single-space-separated words of ``text`` (empty pieces dropped) before the tokens."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), " "), lambda x: x != "")
    return F.concat(words, tokens)


def remove_stop_words(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Drop tokens equal to a stop word, ignoring case; the rest keep their case, order and repeats."""
    lowered = sorted({w.lower() for w in stop_words})
    return F.filter(tokens, lambda t: ~F.lower(t).isin(lowered))


def ngrams(tokens: Column, n: int = 3) -> Column:
    """Every run of ``n`` consecutive tokens joined by single spaces; fewer than ``n`` tokens gives []."""
    size = F.size(tokens)
    grams = F.transform(F.sequence(F.lit(0), size - n), lambda i: F.array_join(F.slice(tokens, i + 1, n), " "))
    return F.when(size >= n, grams).otherwise(F.array().cast("array<string>"))


def term_frequencies(docs: DataFrame, key: str, tokens: str = "tokens") -> DataFrame:
    """Long form ``key, term, tf``: occurrences of each term in each document."""
    return (docs.select(key, F.explode(tokens).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf")))


def tf_idf(docs: DataFrame, key: str, tokens: str = "tokens", n_docs: int | None = None) -> DataFrame:
    """``key, term, weight`` with ``weight = tf * ln((N + 1) / (df + 1))``.

    Pass ``n_docs`` when it is cheaper to count the documents from their source.
    """
    tf = term_frequencies(docs, key, tokens)
    if n_docs is None:
        n_docs = docs.select(key).distinct().count()
    df_t = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return tf.join(df_t, "term").select(
        key, "term", (F.col("tf") * F.log((F.lit(n_docs) + 1) / (F.col("df") + 1))).alias("weight"))


def frequent_vocabulary(tf: DataFrame, key: str, vocab_size: int, min_df: int) -> DataFrame:
    """Terms in at least ``min_df`` documents; the ``vocab_size`` with most occurrences (ties by term)."""
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    return stats.where(F.col("df") >= min_df).orderBy(F.desc("total"), F.asc("term")).limit(vocab_size).select("term")


def hashed_counts(docs: DataFrame, key: str, tokens: str = "tokens", buckets: int = 100_000) -> DataFrame:
    """``key, bucket, count`` of hashed term counts (MurmurHash3, seed 42, as ``HashingTF``)."""
    from pyspark.ml.feature import HashingTF

    vec = HashingTF(inputCol=tokens, outputCol="_v", numFeatures=buckets).transform(docs.select(key, tokens))
    sparse = "v struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
    parts = vec.select(key, F.from_json(F.to_json(F.struct(F.col("_v").alias("v"))), sparse).alias("j"))
    return parts.select(key, F.explode(F.arrays_zip(F.col("j.v.indices").alias("bucket"),
                                                    F.col("j.v.values").alias("count"))).alias("z")).select(
        key, F.col("z.bucket").alias("bucket"), F.col("z.count").alias("count"))


def chi_square_terms(presence: DataFrame, label: str, k: int) -> DataFrame:
    """Top ``k`` terms by Pearson's chi-square of label against term presence: ``term, chi2, rank``.

    ``presence`` holds one row per (document, label, term) present. Only cells of labels
    in which a term occurs are materialised; the labels without it contribute
    ``n_c * df / (N - df)`` in closed form, so no term x label grid is built.
    """
    docs = presence.select("doc", label).distinct()
    n_docs = docs.count()
    sizes = docs.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    cells = presence.select("doc", label, "term").distinct().groupBy("term", label).agg(
        F.count(F.lit(1)).alias("a"))
    df_t = cells.groupBy("term").agg(F.sum("a").alias("df"))
    N = F.lit(float(n_docs))
    j = cells.join(F.broadcast(sizes), label).join(df_t, "term")
    e1 = F.col("n_c") * F.col("df") / N
    e0 = F.col("n_c") * (N - F.col("df")) / N
    cell = (F.pow(F.col("a") - e1, 2) / e1 +
            F.when(e0 > 0, F.pow((F.col("n_c") - F.col("a")) - e0, 2) / e0).otherwise(F.lit(0.0)))
    per = j.groupBy("term").agg(F.sum(cell).alias("present"), F.sum("n_c").alias("covered"), F.first("df").alias("df"))
    absent = F.when(N > F.col("df"), F.col("df") / (N - F.col("df")) * (N - F.col("covered"))).otherwise(F.lit(0.0))
    chi = per.select("term", (F.col("present") + absent).alias("chi2"))
    top = chi.orderBy(F.desc(F.round("chi2", 9)), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc(F.round("chi2", 9)), F.asc("term"))
    return top.select("term", "chi2", F.row_number().over(w).cast("int").alias("rank"))


def sequence_runs(df: DataFrame, group: str, order: str, n: int, partitions: int | None = None) -> DataFrame:
    """Add ``run = floor((position in group by order - 1) / n)`` without sorting a whole group in one task.

    Rows are range-partitioned by (group, order); each task numbers its rows locally and a
    small table of per-task counts gives every task its offset within each group. The ranges are saved first, as
    each evaluation would draw other borders.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, group, order).withColumn("_part", F.spark_partition_id())
    checkpoint_root(spark)
    ranged = ranged.checkpoint()
    local = Window.partitionBy("_part", group).orderBy(order)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    counts = numbered.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        "_part", group, "_off")
    return (numbered.join(offsets, ["_part", group])
            .withColumn("run", F.floor((F.col("_off") + F.col("_local") - 1) / n).cast("int"))
            .drop("_part", "_local", "_off"))
