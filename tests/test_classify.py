import pytest
from pyspark.sql import functions as F

from skein.plans import classify as P
from skein.sources.tables import load


def _acc(df):
    return df.agg(F.avg((F.col("category") == F.col("predicted_category")).cast("double"))).first()[0]


@pytest.fixture(scope="module")
def products(spark, sf001):
    p = load(spark, sf001, "products").dropDuplicates(["product_id"])
    titled = {r.product_id for r in p.where(F.col("title").isNotNull()).collect()}
    cats = {r.category for r in p.collect() if r.category is not None}
    return titled, cats


def test_naive_bayes_default(spark, sf001, products):
    titled, cats = products
    model, scored, report = P.categorize(spark, sf001)
    rows = scored.collect()
    assert {r.product_id for r in rows} == titled
    assert {r.predicted_category for r in rows} <= cats
    held = scored.where(F.col("category").isNotNull() & P.holdout())
    assert abs(report["test_error"] - (1 - _acc(held))) < 1e-9


def test_naive_bayes_quality_at_scale(spark, sf01):
    _, scored, _ = P.categorize(spark, sf01)
    assert _acc(scored.where(F.col("category").isNotNull() & P.holdout())) >= 0.85


def test_vectors_forest(spark, sf001, products):
    titled, cats = products
    out = P.categorize_titles_vectors_forest(spark, sf001).cache()
    assert {r.product_id for r in out.collect()} == titled
    held = out.where(F.col("category").isNotNull() & P.holdout())
    assert _acc(held) >= 0.6


def test_one_vs_rest_beats_majority_share_at_scale(spark, sf01):
    out = P.categorize_titles_one_vs_rest(spark, sf01).cache()
    n = out.count()
    top = out.groupBy("category").count().agg(F.max("count")).first()[0]
    assert n > 0 and _acc(out) >= top / n - 1e-12


def test_naive_bayes_rejects_word_vectors(spark, sf001):
    with pytest.raises(ValueError):
        P.categorize(spark, sf001, "w2v", "nb")


def test_feature_spaces(spark, sf001, products):
    titled, _ = products
    vec = P.title_word_vectors(spark, sf001).collect()
    assert {r.product_id for r in vec} == titled and all(len(r.vector) == P.VECTOR_SIZE for r in vec)
    topics = P.title_topic_features(spark, sf001).collect()
    assert {r.product_id for r in topics} == titled
    assert all(len(r.topics) == P.TOPICS and abs(sum(r.topics) - 1) < 1e-6 for r in topics if sum(r.topics) > 0)


def test_word_vectors_train_on_many_partitions(spark, monkeypatch):
    from skein.operators import text as T

    monkeypatch.setattr(T, "VECTOR_ROWS", 100)
    # made-up texts of two kinds, told apart by their words
    rows = [([f"{'ab'[k % 2]}{(k * j) % 7}" for j in range(1, 12)],) for k in range(350)]
    docs = spark.createDataFrame(rows, "tokens array<string>")
    vectors = T.word_vectors(docs, vectorSize=8, minCount=1, maxIter=8, stepSize=0.2, seed=1)
    assert vectors.getNumPartitions() == 4
    near = [r.word[0] for r in vectors.fit(docs).findSynonyms("a1", 5).collect()]
    assert near.count("a") >= 4


def test_topic_space(spark, sf01):
    out = P.categorize_titles_topics(spark, sf01).cache()
    held = out.where(F.col("category").isNotNull() & P.holdout())
    top = held.groupBy("category").count().agg(F.max("count")).first()[0]
    assert _acc(held) > 2 * top / held.count()
