import pytest
from pyspark.sql import functions as F

from skein.plans import census as P
from tests.oracle import assert_same

SQL_CASES = [
    (P.census_parse, P.CENSUS_PARSE_SQL),
    (P.census_encode, P.CENSUS_ENCODE_SQL),
    (P.census_confusion_matrix, P.CENSUS_CONFUSION_MATRIX_SQL),
    (P.census_best_f1_threshold, P.CENSUS_BEST_F1_THRESHOLD_SQL),
    (P.census_roc_curve, P.CENSUS_ROC_CURVE_SQL),
    (P.census_vector_transforms, P.CENSUS_VECTOR_TRANSFORMS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_parse_quarantines_bad_lines(spark):
    from skein.plans.census import clean_label

    df = spark.createDataFrame([(" >50K. ",), ("<=50K",), (">50K..",), ("",)], "x string")
    assert [r.c for r in df.select(clean_label(F.col("x")).alias("c")).collect()] == [">50K", "<=50K", ">50K.", ""]


def _majority(df, label="label"):
    n = df.count()
    ones = df.where(F.col(label) == 1).count()
    return max(ones, n - ones) / n


def _acc(df, pred):
    return df.agg(F.avg((F.col("label") == F.col(pred)).cast("double"))).first()[0]


@pytest.mark.parametrize("job,pred", [(P.census_tree_classifier, "predicted_label"),
                                      (P.census_forest_classifier, "predicted_label"),
                                      (P.census_boosted_classifier, "predicted_label"),
                                      (P.census_income_svm, "prediction"),
                                      (P.census_network_classifier, "prediction"),
                                      (P.census_reduced_logistic, "prediction")],
                         ids=lambda x: getattr(x, "__name__", x))
def test_classifiers_beat_majority(spark, sf001, job, pred):
    out = job(spark, sf001).cache()
    assert out.count() > 0
    assert out.where(~F.col(pred).isin(0.0, 1.0)).isEmpty()
    assert _acc(out, pred) >= _majority(out)


def test_logistic_auc(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    out = P.census_income_logistic(spark, sf001)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(out)
    assert auc >= 0.75
    assert out.where((F.col("prediction") == 1.0) != (F.col("probability") > 0.5)).isEmpty()


def test_kmeans_assigns_nearest(spark, sf001):
    from skein.operators import models as M

    v = M.with_vector(P.encoded(spark, sf001))
    model = M.kmeans(v, k=2)
    centres = model.clusterCenters()
    got = {r.line_no: r.cluster for r in P.census_kmeans(spark, sf001).collect()}
    assert set(got.values()) == {0, 1}
    for r in v.limit(200).collect():
        d = [float(((r.features.toArray() - c) ** 2).sum()) for c in centres]
        assert got[r.line_no] == d.index(min(d))


def test_regressions_and_tuning(spark, sf001):
    lr = P.census_linear_regression(spark, sf001).first()
    assert lr.r2 >= 0 and 0 <= lr.nonzero <= 34 and lr.rows > 0
    label = P.encoded(spark, sf001).agg(F.stddev_pop("label")).first()[0]
    assert lr.rmse <= label + 1e-9
    cv = P.census_cross_validate(spark, sf001).collect()
    assert len(cv) == 4 and sum(r.chosen for r in cv) == 1
    assert all(0 <= r.mean_auc <= 1 for r in cv)
    assert [r for r in cv if r.chosen][0].mean_auc >= 0.75
    tvs = P.census_validate_split(spark, sf001).collect()
    assert len(tvs) == 12 and sum(r.chosen for r in tvs) == 1
    best = min(r.rmse for r in tvs)
    assert [r for r in tvs if r.chosen][0].rmse == best
    glm = {r.term: r.coefficient for r in P.census_glm(spark, sf001).collect()}
    assert "(Intercept)" in glm and glm["education_num"] > 0
    trees = P.census_tree_regression(spark, sf001)
    assert trees.count() > 0
