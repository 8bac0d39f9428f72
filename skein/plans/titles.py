"""Product-title jobs: clean-up, segmentation, token stages and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.text import FULL_WIDTH, HALF_WIDTH, normalize_title
from skein.operators import text as T
from skein.operators.relational import merge_short_texts
from skein.sources.tables import load

NGRAM_N = 3
VOCAB_SIZE = 100_000
MIN_DF = 5
HASH_BUCKETS = 100_000
CHI_SQUARE_TOP = 100
MERGE_RUN = 5


def distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """One row per product id (repeated rows of a product are identical copies)."""
    return load(spark, root, "products").dropDuplicates(["product_id"])


def titled_products(spark: SparkSession, root: str) -> DataFrame:
    return distinct_products(spark, root).where(F.col("title").isNotNull())


def segmented_titles(spark: SparkSession, root: str, products: DataFrame | None = None) -> DataFrame:
    """``product_id, tokens`` of every titled product."""
    p = titled_products(spark, root) if products is None else products
    return T.segment(p, "product_id", "title", load(spark, root, "lexicon"))


def prepared_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``product_id, category, brand, title, tokens`` after the full preparation for classification.

    Order: segment, tag units, tag medicine terms, prepend brand words, remove stop words.
    """
    lex = load(spark, root, "lexicon")
    products = titled_products(spark, root)
    seg = T.segment(products, "product_id", "title", lex, keep=("category", "brand", "title"))
    units, med, stop = T.term_list(lex, "unit"), T.term_list(lex, "med"), T.term_list(lex, "stop")
    tokens = T.tag_terms(T.tag_units(F.col("tokens"), units), med)
    tokens = T.remove_stop_words(T.prepend_words(tokens, F.col("brand")), stop + T.EXTRA_STOP_WORDS)
    return seg.select("product_id", "category", "brand", "title", tokens.alias("tokens"))


def normalize_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles without bracketed slogans or price notes, in half-width forms with single spaces."""
    return titled_products(spark, root).select("product_id", normalize_title(F.col("title")).alias("clean_title"))


def segment_titles(spark: SparkSession, root: str) -> DataFrame:
    """Unspaced titles split into dictionary tokens."""
    return segmented_titles(spark, root)


def tag_units(spark: SparkSession, root: str) -> DataFrame:
    """Title tokens with quantities replaced by unit tags and bare numbers dropped."""
    units = T.term_list(load(spark, root, "lexicon"), "unit")
    return segmented_titles(spark, root).select("product_id", T.tag_units(F.col("tokens"), units).alias("tokens"))


def tag_medicine_terms(spark: SparkSession, root: str) -> DataFrame:
    """Title tokens with ``_MED_`` inserted after each medicine term."""
    med = T.term_list(load(spark, root, "lexicon"), "med")
    return segmented_titles(spark, root).select("product_id", T.tag_terms(F.col("tokens"), med).alias("tokens"))


def prepare_title_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Title tokens ready for classification, with the category."""
    return prepared_tokens(spark, root).select("product_id", "category", "tokens")


def title_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Word trigrams of the segmented titles."""
    return segmented_titles(spark, root).select("product_id", T.ngrams(F.col("tokens"), NGRAM_N).alias("ngrams"))


def title_count_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Term counts of prepared tokens over terms found in at least five titles."""
    tf = T.term_frequencies(prepared_tokens(spark, root), "product_id")
    vocab = T.frequent_vocabulary(tf, "product_id", VOCAB_SIZE, MIN_DF)
    return tf.join(vocab, "term", "left_semi").select("product_id", "term", F.col("tf").alias("count"))


def title_hashed_tf(spark: SparkSession, root: str) -> DataFrame:
    """Hashed term counts of prepared tokens in 100,000 buckets."""
    return T.hashed_counts(prepared_tokens(spark, root), "product_id", "tokens", HASH_BUCKETS)


def title_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weight of every term of every prepared title."""
    return T.tf_idf(prepared_tokens(spark, root), "product_id", n_docs=titled_products(spark, root).count())


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """Categories numbered from 0 by descending row count (ties by name)."""
    counts = (load(spark, root, "products").where(F.col("category").isNotNull()).groupBy("category")
              .agg(F.count(F.lit(1)).alias("rows")))
    w = Window.orderBy(F.desc("rows"), F.asc("category"))
    return counts.select("category", "rows", (F.row_number().over(w) - 1).cast("int").alias("label_index"))


def term_chi_square_top(spark: SparkSession, root: str) -> DataFrame:
    """The 100 title terms most dependent on the category by Pearson's chi-square."""
    prep = prepared_tokens(spark, root).where(F.col("category").isNotNull())
    presence = prep.select(F.col("product_id").alias("doc"), "category", F.explode("tokens").alias("term"))
    docs_without_terms = prep.where(F.size("tokens") == 0).select(
        F.col("product_id").alias("doc"), "category", F.lit(None).cast("string").alias("term"))
    return T.chi_square_terms(presence.unionByName(docs_without_terms), "category", CHI_SQUARE_TOP).where(
        F.col("term").isNotNull())


def merge_short_titles(spark: SparkSession, root: str) -> DataFrame:
    """Runs of five same-category titles (by product id) joined into longer texts."""
    p = distinct_products(spark, root).where(F.col("category").isNotNull() & F.col("title").isNotNull())
    runs = T.sequence_runs(p.select("product_id", "category", "brand", "title"), "category", "product_id", MERGE_RUN)
    merged = runs.groupBy("category", "run").agg(
        F.array_sort(F.collect_list(F.struct("product_id", "title", "brand"))).alias("r"))
    return merged.select(
        "category", "run",
        F.array_join(F.filter(F.transform("r", lambda x: x["brand"]), lambda b: b.isNotNull()), " ").alias("brands"),
        F.array_join(F.transform("r", lambda x: x["title"]), " ").alias("titles"))


def merged_titles_by_window(spark: SparkSession, root: str) -> DataFrame:
    """The same runs computed with one window per category (simple, but one task per category)."""
    p = distinct_products(spark, root).where(F.col("category").isNotNull() & F.col("title").isNotNull())
    return merge_short_texts(p, "category", "product_id", MERGE_RUN, {"brands": "brand", "titles": "title"})


_DISTINCT = "(SELECT DISTINCT ON (product_id) * FROM products)"

NORMALIZE_TITLES_SQL = f"""
SELECT product_id, trim(regexp_replace(regexp_replace(regexp_replace(
         translate(title, '{FULL_WIDTH.replace("'", "''")}', '{HALF_WIDTH.replace("'", "''")}'),
         '【[^】]*】', '', 'g'), '\\([^()]*元\\)', '', 'g'),
         '[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+',
         ' ', 'g'), ' ') AS clean_title
FROM {_DISTINCT} WHERE title IS NOT NULL
"""

CATEGORY_INDEX_SQL = """
SELECT category, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS INTEGER) AS label_index
FROM products WHERE category IS NOT NULL GROUP BY category
"""

MERGE_SHORT_TITLES_SQL = f"""
WITH p AS (SELECT product_id, category, brand, title,
                  CAST(floor((row_number() OVER (PARTITION BY category ORDER BY product_id) - 1) / {MERGE_RUN}) AS INTEGER)
                    AS run
           FROM {_DISTINCT} WHERE category IS NOT NULL AND title IS NOT NULL)
SELECT category, run, coalesce(string_agg(brand, ' ' ORDER BY product_id), '') AS brands,
       string_agg(title, ' ' ORDER BY product_id) AS titles
FROM p GROUP BY category, run
"""
