"""Jobs over tagged news articles: term statistics, line search, topics and tag classification."""

from __future__ import annotations

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import text as T
from skein.operators.relational import contains_any
from skein.session import scratch_path
from skein.sources.tables import load

SEARCH_TERMS = ["100", "2026", "999"]
TOPICS = 10
TOPIC_ROUNDS = 10
TOPIC_TERMS = 5
VECTOR_SIZE = 50
VECTOR_MIN_COUNT = 2
NETWORK_ROUNDS = 100
SPLIT_SEED = 1234
# Tokens made only of punctuation (any script, including full-width forms) carry no topic.
PUNCTUATION_TOKEN = r"^[\p{P}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]+$"
DIGITS_TOKEN = "^[0-9]+$"


def _news(spark, root) -> DataFrame:
    return load(spark, root, "news")


def _distinct_bodies(spark, root) -> DataFrame:
    """One row per article with a body (repeated rows of an article are identical copies)."""
    return _news(spark, root).where(F.col("body").isNotNull()).dropDuplicates(["news_id"])


def segmented_bodies(spark: SparkSession, root: str) -> DataFrame:
    """``news_id, tokens`` of every article with a body."""
    return T.segment(_distinct_bodies(spark, root), "news_id", "body", load(spark, root, "lexicon"))


def news_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every segmented term over all news rows with a body, repeated rows included."""
    copies = _news(spark, root).where(F.col("body").isNotNull()).groupBy("news_id").agg(
        F.count(F.lit(1)).alias("copies"))
    tf = T.term_frequencies(segmented_bodies(spark, root), "news_id")
    return tf.join(copies, "news_id").groupBy("term").agg(F.sum(F.col("tf") * F.col("copies")).alias("count"))


def news_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct segmented terms and of articles with a body."""
    seg = segmented_bodies(spark, root)
    terms = seg.select(F.explode("tokens").alias("t")).agg(F.count_distinct("t").alias("terms"))
    documents = seg.count()
    return terms.select("terms", F.lit(documents).cast("long").alias("documents"))


def search_news(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (article, line) pairs whose line contains one of the search terms."""
    lines = _news(spark, root).where(F.col("body").isNotNull()).select(
        "news_id", F.explode(F.split("body", "\n")).alias("line")).where(F.col("line") != "")
    return lines.where(contains_any("line", SEARCH_TERMS)).select("news_id", "line").distinct()


def topic_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``news_id, tag, tokens`` for topic modelling: no stop terms, punctuation or bare digits."""
    stop = T.term_list(load(spark, root, "lexicon"), "stop")
    docs = _distinct_bodies(spark, root).where(F.col("body") != "")
    seg = T.segment(docs, "news_id", "body", load(spark, root, "lexicon"), keep=("tag",))
    clean = F.filter("tokens", lambda t: ~t.isin(stop) & ~t.rlike(PUNCTUATION_TOKEN) & ~t.rlike(DIGITS_TOKEN))
    return seg.select("news_id", "tag", clean.alias("tokens"))


def discover_topics(spark: SparkSession, root: str) -> DataFrame:
    """Ten topics of the news corpus, five readable terms each, from an EM-fitted topic model.

    The model's log-likelihood and perplexity are written as a one-line report.
    """
    docs = topic_tokens(spark, root)
    cv = T.term_counts(docs, "counts").fit(docs)
    counts = cv.transform(docs).cache()
    model = LDA(k=TOPICS, maxIter=TOPIC_ROUNDS, optimizer="em", featuresCol="counts", seed=7).fit(counts)
    report = scratch_path(spark, "discover-topics")
    spark.createDataFrame([(float(model.logLikelihood(counts)), float(model.logPerplexity(counts)))],
                          "log_likelihood double, log_perplexity double").write.json(report)
    vocab = spark.createDataFrame(list(enumerate(cv.vocabulary)), "idx int, term string")
    topics = model.describeTopics(TOPIC_TERMS).select(
        "topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "z"))
    named = topics.select("topic", "pos", F.col("z.termIndices").alias("idx"), F.col("z.termWeights").alias("w")).join(
        vocab, "idx")
    return named.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("pos", "term", "w"))).alias("r")).select(
        F.col("topic").cast("int"), F.transform("r", lambda x: x["term"]).alias("terms"),
        F.transform("r", lambda x: x["w"]).alias("weights"))


def classify_news(spark: SparkSession, root: str) -> DataFrame:
    """Tags predicted for the test split from mean word vectors and a one-hidden-layer network."""
    docs = T.segment(_distinct_bodies(spark, root).where(F.col("tag").isNotNull() & (F.col("body") != "")),
                     "news_id", "body", load(spark, root, "lexicon"), keep=("tag",))
    train, test = docs.randomSplit([0.8, 0.2], SPLIT_SEED)
    labels = StringIndexer(inputCol="tag", outputCol="label").fit(train)
    w2v = T.word_vectors(train, vectorSize=VECTOR_SIZE, minCount=VECTOR_MIN_COUNT, seed=SPLIT_SEED).fit(train)
    classes = len(labels.labels)
    mlp = MultilayerPerceptronClassifier(layers=[VECTOR_SIZE, (VECTOR_SIZE + classes) // 2, classes],
                                         maxIter=NETWORK_ROUNDS, seed=SPLIT_SEED)
    model = mlp.fit(w2v.transform(labels.transform(train)))
    pred = model.transform(w2v.transform(test))
    back = IndexToString(inputCol="prediction", outputCol="predicted_tag", labels=labels.labels)
    out = back.transform(pred).select("news_id", "tag", "predicted_tag")
    acc = out.agg(F.avg((F.col("tag") == F.col("predicted_tag")).cast("double"))).first()[0]
    spark.createDataFrame([(acc,)], "test_accuracy double").write.json(scratch_path(spark, "classify-news"))
    return out


SEARCH_NEWS_SQL = f"""
SELECT DISTINCT news_id, line FROM (
  SELECT news_id, unnest(string_split(body, chr(10))) AS line FROM news WHERE body IS NOT NULL)
WHERE line <> '' AND ({' OR '.join(f"contains(line, '{t}')" for t in SEARCH_TERMS)})
"""
