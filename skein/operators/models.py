"""Model operators over ``label`` / ``features`` tables, built on ``pyspark.ml``.

Each returns the fitted model (carrying coefficients, trees or loss history) together
with a scored table, so callers can both report on the model and use its output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression, MultilayerPerceptronClassifier, NaiveBayes,
    OneVsRest, RandomForestClassifier,
)
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.regression import (
    AFTSurvivalRegression, DecisionTreeRegressor, GBTRegressor, GeneralizedLinearRegression, LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import CrossValidator, TrainValidationSplit
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

__all__ = [
    "with_vector", "logistic_regression", "linear_svm", "indexed_tree_flow", "mlp_classifier", "one_vs_rest",
    "naive_bayes", "linear_regression", "regressor", "survival_regression", "glm", "kmeans", "lda",
    "save_and_reload", "cross_validate", "validate_split", "ColumnExpression",
]


def with_vector(df: DataFrame, array_col: str = "features", out: str = "features") -> DataFrame:
    """Replace an ``array<double>`` column by an ML vector column."""
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def logistic_regression(train: DataFrame, max_iter: int = 100, reg: float = 0.0, elastic_net: float = 0.0,
                        threshold: float = 0.5, **extra):
    return LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net, threshold=threshold,
                              **extra).fit(train)


def linear_svm(train: DataFrame, max_iter: int = 100, **extra):
    return LinearSVC(maxIter=max_iter, **extra).fit(train)


def indexed_tree_flow(train: DataFrame, classifier, max_categories: int = 4) -> PipelineModel:
    """Index labels by frequency and low-cardinality features, fit, and restore labels as ``predicted_label``."""
    labels = StringIndexer(inputCol="label", outputCol="indexed_label", stringOrderType="frequencyDesc").fit(train)
    feats = VectorIndexer(inputCol="features", outputCol="indexed_features", maxCategories=max_categories)
    classifier.setLabelCol("indexed_label").setFeaturesCol("indexed_features")
    back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels.labels)
    return Pipeline(stages=[labels, feats, classifier, back]).fit(train)


def tree_classifier(seed: int = 42):
    return DecisionTreeClassifier(seed=seed)


def forest_classifier(trees: int = 10, seed: int = 42):
    return RandomForestClassifier(numTrees=trees, seed=seed)


def gbt_classifier(max_iter: int = 10, seed: int = 42):
    return GBTClassifier(maxIter=max_iter, seed=seed)


def mlp_classifier(train: DataFrame, layers: Sequence[int], max_iter: int = 100, seed: int = 42, **extra):
    return MultilayerPerceptronClassifier(layers=list(layers), maxIter=max_iter, seed=seed, **extra).fit(train)


def one_vs_rest(train: DataFrame, base=None):
    return OneVsRest(classifier=base or LogisticRegression()).fit(train)


def naive_bayes(train: DataFrame, smoothing: float = 1.0):
    return NaiveBayes(modelType="multinomial", smoothing=smoothing).fit(train)


def linear_regression(train: DataFrame, reg: float = 0.3, elastic_net: float = 0.8, max_iter: int = 100):
    return LinearRegression(regParam=reg, elasticNetParam=elastic_net, maxIter=max_iter).fit(train)


def regressor(kind: str, max_iter: int = 10, trees: int = 20, seed: int = 42):
    """An unfitted tree (``tree``), forest (``forest``) or boosted-tree (``boosted``) regressor."""
    if kind == "tree":
        return DecisionTreeRegressor(seed=seed)
    if kind == "forest":
        return RandomForestRegressor(numTrees=trees, seed=seed)
    if kind == "boosted":
        return GBTRegressor(maxIter=max_iter, seed=seed)
    raise ValueError(kind)


def survival_regression(train: DataFrame, censor: str = "censor", quantiles: Sequence[float] = (0.3, 0.6)):
    return AFTSurvivalRegression(censorCol=censor, quantileProbabilities=list(quantiles),
                                 quantilesCol="quantiles").fit(train)


def glm(train: DataFrame, family: str = "binomial", link: str | None = None, max_iter: int = 25):
    kw = {"link": link} if link else {}
    return GeneralizedLinearRegression(family=family, maxIter=max_iter, **kw).fit(train)


def kmeans(train: DataFrame, k: int = 2, seed: int = 1):
    return KMeans(k=k, seed=seed).fit(train)


def lda(train: DataFrame, k: int = 10, max_iter: int = 10, optimizer: str = "online", seed: int = 7,
        features: str = "features"):
    return LDA(k=k, maxIter=max_iter, optimizer=optimizer, seed=seed, featuresCol=features).fit(train)


def save_and_reload(model, path: str):
    """Save a fitted model and load it back with the matching reader."""
    model.write().overwrite().save(path)
    return type(model).load(path)


def cross_validate(df: DataFrame, estimator, grid, folds: int = 2, seed: int = 42, metric: str = "areaUnderROC"):
    ev = BinaryClassificationEvaluator(metricName=metric)
    return CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=ev, numFolds=folds,
                          seed=seed).fit(df)


def validate_split(df: DataFrame, estimator, grid, ratio: float = 0.8, seed: int = 42, metric: str = "rmse"):
    ev = RegressionEvaluator(metricName=metric)
    return TrainValidationSplit(estimator=estimator, estimatorParamMaps=grid, evaluator=ev, trainRatio=ratio,
                                seed=seed).fit(df)


def probability_of(col: str = "probability", index: int = 1):
    """The probability of class ``index`` from a probability vector column."""
    return vector_to_array(F.col(col))[index]


class ColumnExpression(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that adds ``outputCol`` from a SQL expression in which ``__INPUT__`` names ``inputCol``.

    All state lives in params, so pipelines holding it save and load like built-in ones.
    """

    from pyspark.ml.param import Param, Params, TypeConverters

    expression = Param(Params._dummy(), "expression", "SQL expression over __INPUT__",
                       typeConverter=TypeConverters.toString)

    def __init__(self, inputCol: str = "input", outputCol: str = "output", expression: str = "__INPUT__"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, expression=expression)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        expr = self.getOrDefault(self.expression).replace("__INPUT__", f"`{self.getInputCol()}`")
        return dataset.withColumn(self.getOutputCol(), F.expr(expr))
