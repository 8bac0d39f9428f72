"""Product-category classifiers over prepared title tokens, and title feature spaces.

Feature spaces: counts of all title terms, weighted by inverse document frequency
(the default), mean word vectors, or topic mixtures. An exact vocabulary keeps the vectors as narrow as the terms in use. Classifiers: multinomial naive Bayes
(the default), one-vs-rest logistic regression, or a random forest. A fixed fifth of
the labelled products, chosen by a hash of the product id, is held out for testing.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, OneVsRest, RandomForestClassifier
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.text import sequence_runs, term_counts, word_vectors
from skein.plans.titles import MERGE_RUN, prepared_tokens
from skein.session import scratch_path

HOLDOUT_SHARE = 5
VECTOR_SIZE, VECTOR_WINDOW, VECTOR_ROUNDS, VECTOR_MIN_COUNT = 60, 5, 4, 0
FOREST_TREES = 25
OVR_ROUNDS, OVR_REG, OVR_ELASTIC_NET = 150, 0.3, 0.8
# Binary models of one-vs-rest fitted at the same time (each is itself a distributed job).
OVR_PARALLEL_FITS = 4
TOPICS, TOPIC_ROUNDS = 30, 50
SEED = 42


def holdout(col: str = "product_id") -> F.Column:
    """True for the fixed fifth of products held out for testing."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(HOLDOUT_SHARE)) == 0


def _features(space: str, docs: DataFrame):
    if space == "word":
        return [term_counts(docs, "tf"), IDF(inputCol="tf", outputCol="features")]
    if space == "w2v":
        return [word_vectors(docs, vectorSize=VECTOR_SIZE, windowSize=VECTOR_WINDOW, maxIter=VECTOR_ROUNDS,
                             minCount=VECTOR_MIN_COUNT, seed=SEED)]
    if space == "topic":
        return _topic_model(docs, "features")
    raise ValueError(space)


def _topic_model(labelled: DataFrame, into: str) -> list:
    """Fitted stages that turn tokens into topic mixtures.

    Single titles are too short to show which terms go together, so the model is fitted on runs of titles of a category.
    """
    runs = sequence_runs(labelled.select("product_id", "category", "tokens"), "category", "product_id", MERGE_RUN)
    merged = runs.groupBy("category", "run").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("product_id", "tokens"))),
                              lambda x: x["tokens"])).alias("tokens")).cache()
    counts = term_counts(merged, "counts").fit(merged)
    topics = LDA(k=TOPICS, maxIter=TOPIC_ROUNDS, featuresCol="counts", topicDistributionCol=into, seed=SEED).fit(counts.transform(merged))
    merged.unpersist()
    return [counts, topics]


def _classifier(algorithm: str):
    if algorithm == "nb":
        return NaiveBayes(modelType="multinomial", featuresCol="features", labelCol="label")
    if algorithm == "lr":
        # TF-IDF weights already share one scale; penalising raw coefficients keeps the strong
        # elastic-net penalty from zeroing every term of a rare category.
        base = LogisticRegression(maxIter=OVR_ROUNDS, regParam=OVR_REG, elasticNetParam=OVR_ELASTIC_NET,
                                  standardization=False)
        return OneVsRest(classifier=base, featuresCol="features", labelCol="label", parallelism=OVR_PARALLEL_FITS)
    if algorithm == "rf":
        return RandomForestClassifier(numTrees=FOREST_TREES, seed=SEED, featuresCol="features", labelCol="label")
    raise ValueError(algorithm)


def categorize(spark: SparkSession, root: str, space: str = "word", algorithm: str = "nb"):
    """Fit the (space, algorithm) classifier; returns (model, all titled products scored, report)."""
    if space == "w2v" and algorithm == "nb":
        raise ValueError("naive Bayes needs non-negative features; use the word or topic space")
    docs = prepared_tokens(spark, root).cache()
    labelled = docs.where(F.col("category").isNotNull())
    train, test = labelled.where(~holdout()), labelled.where(holdout())
    labels = StringIndexer(inputCol="category", outputCol="label", stringOrderType="frequencyDesc")
    back = IndexToString(inputCol="prediction", outputCol="predicted_category")
    fitted = Pipeline(stages=[labels, *_features(space, train), _classifier(algorithm)]).fit(train)
    back.setLabels(fitted.stages[0].labels)
    model = PipelineModel(stages=[*fitted.stages, back])
    path = scratch_path(spark, f"categorize-{space}-{algorithm}")
    model.write().overwrite().save(f"{path}/model")
    model = PipelineModel.load(f"{path}/model")

    def error(df):
        return 1.0 - df.agg(F.avg((F.col("category") == F.col("predicted_category")).cast("double"))).first()[0]

    report = {"space": space, "algorithm": algorithm,
              "train_error": error(model.transform(train)), "test_error": error(model.transform(test))}
    spark.createDataFrame([(json.dumps(report),)], "value string").write.text(f"{path}/report")
    scored = model.transform(docs).select("product_id", "brand", "title", "category", "predicted_category")
    scored.write.parquet(f"{path}/predictions")
    return model, spark.read.parquet(f"{path}/predictions"), report


def categorize_titles(spark: SparkSession, root: str) -> DataFrame:
    """Predicted category of every titled product from TF-IDF title features and naive Bayes."""
    return categorize(spark, root, "word", "nb")[1]


def categorize_titles_one_vs_rest(spark: SparkSession, root: str) -> DataFrame:
    """Held-out products classified by one binary logistic model per category over TF-IDF features."""
    _, scored, _ = categorize(spark, root, "word", "lr")
    return scored.where(F.col("category").isNotNull() & holdout()).select("product_id", "category",
                                                                          "predicted_category")


def categorize_titles_vectors_forest(spark: SparkSession, root: str) -> DataFrame:
    """Every titled product classified by a 25-tree forest over mean word vectors of its tokens."""
    _, scored, _ = categorize(spark, root, "w2v", "rf")
    return scored.select("product_id", "category", "predicted_category")


def categorize_titles_topics(spark: SparkSession, root: str) -> DataFrame:
    """Every titled product classified by a 25-tree forest over the topic mixture of its title."""
    _, scored, _ = categorize(spark, root, "topic", "rf")
    return scored.select("product_id", "category", "predicted_category")


def title_word_vectors(spark: SparkSession, root: str) -> DataFrame:
    """60-dimension mean word vector of each product's prepared title tokens."""
    docs = prepared_tokens(spark, root)
    model = _features("w2v", docs)[0].fit(docs)
    return model.transform(docs).select("product_id", vector_to_array("features").alias("vector"))


def title_topic_features(spark: SparkSession, root: str) -> DataFrame:
    """30-topic mixture of each product's title terms, from a topic model fitted on merged same-category runs."""
    docs = prepared_tokens(spark, root).cache()
    labelled = docs.where(F.col("category").isNotNull())
    counts, topics = _topic_model(labelled, "mixture")
    mix = topics.transform(counts.transform(docs))
    return mix.select("product_id", "category", vector_to_array("mixture").alias("topics"))
