"""Census-record jobs: parsing and encoding raw lines, then income models and their evaluation."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import PCA, Binarizer, Normalizer, RFormula, StandardScaler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import WHITESPACE_CLASS
from skein.operators import evaluation as EV
from skein.operators import models as M
from skein.session import scratch_path
from skein.sources.tables import load

FIELDS = ["age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
          "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country"]
NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
SEPARATOR = ", "
LABELS = ["<=50K", ">50K"]
# Fixed vocabularies of the one-hot blocks, in slot order.
MARITAL = ["Married-civ-spouse", "Divorced", "Never-married", "Separated", "Widowed", "Married-spouse-absent",
           "Married-AF-spouse"]
OCCUPATION = ["Tech-support", "Craft-repair", "Other-service", "Sales", "Exec-managerial", "Prof-specialty",
              "Handlers-cleaners", "Machine-op-inspct", "Adm-clerical", "Farming-fishing", "Transport-moving",
              "Priv-house-serv", "Protective-serv", "Armed-Forces"]
RACE = ["White", "Asian-Pac-Islander", "Amer-Indian-Eskimo", "Other", "Black"]
SEX = ["Female", "Male"]
ENCODED_REQUIRED = ["age", "fnlwgt", "education_num", "marital_status", "occupation", "race", "sex",
                    "capital_gain", "capital_loss", "hours_per_week"]
NUMERIC_SLOTS = [0, 1, 2, 31, 32, 33]
EDUCATION_SLOT = 2
HIGH_EDUCATION = 13
SEED = 42
RECORDS_TABLE = "census_records"
GLM_FORMULA = "label ~ age + education_num + hours_per_week + marital_status + sex"
INTEGER = "^-?[0-9]+$"
NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def _fields(line: Column) -> Column:
    return F.split(line, SEPARATOR)


def clean_label(raw: Column) -> Column:
    """Income label with surrounding white space and one trailing period removed."""
    trimmed = F.regexp_replace(raw, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    return F.regexp_replace(trimmed, r"\.$", "")


def _split_lines(spark, root) -> DataFrame:
    return load(spark, root, "census_lines").select("line_no", _fields(F.col("line")).alias("f"))


def _field(i: int) -> Column:
    return F.get(F.col("f"), i)


def parse_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(accepted typed records, rejected ``line_no, line, reason``)."""
    lines = load(spark, root, "census_lines").select("line_no", "line", _fields(F.col("line")).alias("f"))
    bad_num = F.lit(False)
    for name in NUMERIC:
        v = _field(FIELDS.index(name))
        bad_num = bad_num | ~((v == "?") | v.rlike(INTEGER) & v.try_cast("int").isNotNull())
    label = clean_label(_field(14))
    reason = (F.when(F.size("f") < 15, F.lit("fewer than 15 fields"))
              .when(bad_num, F.lit("numeric field not an integer"))
              .when(~label.isin(LABELS), F.lit("unknown income label")))
    tagged = lines.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    cols = []
    for i, name in enumerate(FIELDS):
        v = F.when(_field(i) != "?", _field(i))
        cols.append(v.cast("int").alias(name) if name in NUMERIC else v.alias(name))
    accepted = tagged.where(F.col("reason").isNull()).select(
        "line_no", *cols, label.alias("income"), F.when(label == ">50K", 1).otherwise(0).alias("label"))
    return accepted, rejected


def census_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed census records; rejected lines are quarantined and accepted rows appended to a catalog table."""
    accepted, rejected = parse_records(spark, root)
    out = scratch_path(spark, "census-parse")
    rejected.write.parquet(f"{out}/quarantine")
    accepted.write.parquet(f"{out}/accepted")
    saved = spark.read.parquet(f"{out}/accepted")
    if spark.catalog.tableExists(RECORDS_TABLE):
        saved.write.insertInto(RECORDS_TABLE)
    else:
        saved.write.option("path", f"{out}/table").saveAsTable(RECORDS_TABLE)
    return saved


def encoded(spark: SparkSession, root: str) -> DataFrame:
    """``line_no, features (34 doubles), label`` for every line that encodes cleanly."""
    s = _split_lines(spark, root)
    fld = {name: _field(i) for i, name in enumerate(FIELDS)}
    label = clean_label(_field(14))
    ok = (F.size("f") >= 15) & label.isin(LABELS)
    for name in ENCODED_REQUIRED:
        ok = ok & (fld[name] != "?")
    for name in NUMERIC:
        ok = ok & fld[name].rlike(NUMBER)
    ok = ok & fld["marital_status"].isin(MARITAL) & fld["occupation"].isin(OCCUPATION) & fld["race"].isin(RACE) \
        & fld["sex"].isin(SEX)
    num = {name: fld[name].cast("double") for name in NUMERIC}
    slots = [num["age"], num["fnlwgt"], num["education_num"]]
    for name, vocab in (("marital_status", MARITAL), ("occupation", OCCUPATION), ("race", RACE), ("sex", SEX)):
        slots += [(fld[name] == v).cast("double") for v in vocab]
    slots += [num["capital_gain"], num["capital_loss"], num["hours_per_week"]]
    return s.where(ok).select("line_no", F.array(*slots).alias("features"),
                              F.when(label == ">50K", 1.0).otherwise(0.0).alias("label"))


def _vectors(spark, root) -> DataFrame:
    return M.with_vector(encoded(spark, root))


def _report(spark, name: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload, default=float),)], "value string").write.text(
        scratch_path(spark, name))


def census_encode(spark: SparkSession, root: str) -> DataFrame:
    """34-slot numeric feature vectors with a binary income label."""
    return encoded(spark, root)


def _education_score(spark, root) -> DataFrame:
    return encoded(spark, root).select("label", F.col("features")[EDUCATION_SLOT].alias("score"))


def census_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points and area when ranking records by years of education."""
    return EV.roc_curve(_education_score(spark, root), "label", "score")


def census_best_f1_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F-measure per education threshold, marking the best threshold."""
    return EV.threshold_f1(_education_score(spark, root), "label", "score")


def census_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and per-class false-positive rates of the rule "education of 13 years or more"."""
    e = encoded(spark, root).select(
        F.col("label").cast("int").alias("label"),
        (F.col("features")[EDUCATION_SLOT] >= HIGH_EDUCATION).cast("int").alias("prediction"))
    return EV.confusion_matrix(e, "label", "prediction")


def census_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Two clusters of the unscaled encoded records; centres and cost are reported."""
    v = _vectors(spark, root)
    model = M.kmeans(v, k=2)
    _report(spark, "census-kmeans", {"centres": [c.tolist() for c in model.clusterCenters()],
                                     "cost": model.summary.trainingCost})
    return model.transform(v).select("line_no", F.col("prediction").cast("int").alias("cluster"))


def census_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net least-squares fit of the income label; one row of fit quality."""
    v = _vectors(spark, root)
    model = M.linear_regression(v, reg=0.3, elastic_net=0.8)
    s = model.summary
    out = scratch_path(spark, "census-linear-regression")
    s.residuals.write.parquet(f"{out}/residuals")
    _report(spark, "census-linear-regression-history", {"objective_history": list(s.objectiveHistory)})
    nonzero = int(sum(1 for c in model.coefficients.toArray() if c != 0.0))
    return spark.createDataFrame([(int(s.numInstances), float(s.rootMeanSquaredError), float(s.r2), nonzero)],
                                 "rows bigint, rmse double, r2 double, nonzero int")


def census_glm(spark: SparkSession, root: str) -> DataFrame:
    """Binomial model of income from age, education, hours, marital status and sex; one row per term."""
    accepted, _ = parse_records(spark, root)
    rows = accepted.where(F.col("age").isNotNull() & F.col("education_num").isNotNull()
                          & F.col("hours_per_week").isNotNull() & F.col("marital_status").isNotNull()
                          & F.col("sex").isNotNull()).withColumn("label", F.col("label").cast("double"))
    formula = RFormula(formula=GLM_FORMULA, featuresCol="features", labelCol="glm_label").fit(rows)
    data = formula.transform(rows)
    model = M.glm(data.withColumnRenamed("label", "raw_label").withColumnRenamed("glm_label", "label"))
    attrs = data.schema["features"].metadata["ml_attr"]["attrs"]
    names = sorted([a for kind in attrs.values() for a in kind], key=lambda a: a["idx"])
    s = model.summary
    _report(spark, "census-glm", {"deviance": s.deviance, "null_deviance": s.nullDeviance, "aic": s.aic})
    terms = [("(Intercept)", float(model.intercept))]
    terms += [(a["name"], float(c)) for a, c in zip(names, model.coefficients.toArray())]
    return spark.createDataFrame(terms, "term string, coefficient double")


def census_tree_regression(spark: SparkSession, root: str) -> DataFrame:
    """Tree, forest and boosted-tree regressions of the income label on a 70/30 split; test predictions."""
    train, test = _vectors(spark, root).randomSplit([0.7, 0.3], SEED)
    out = test.select("line_no", "label", "features")
    for kind in ("tree", "forest", "boosted"):
        model = M.regressor(kind).fit(train)
        out = model.transform(out).withColumnRenamed("prediction", f"{kind}_prediction")
    return out.select("line_no", "label", "tree_prediction", "forest_prediction", "boosted_prediction")


def census_vector_transforms(spark: SparkSession, root: str) -> DataFrame:
    """L1- and max-normalised, binarised (> 0.5) and numeric-slot versions of each feature vector."""
    stages = [Normalizer(inputCol="features", outputCol="v_l1", p=1.0),
              Normalizer(inputCol="features", outputCol="v_linf", p=float("inf")),
              Binarizer(inputCol="features", outputCol="v_bin", threshold=0.5),
              VectorSlicer(inputCol="features", outputCol="v_num", indices=NUMERIC_SLOTS)]
    v = _vectors(spark, root)
    t = Pipeline(stages=stages).fit(v).transform(v)
    return t.select("line_no", vector_to_array("v_l1").alias("l1"), vector_to_array("v_linf").alias("linf"),
                    vector_to_array("v_bin").alias("binary"), vector_to_array("v_num").alias("numeric"))


def census_income_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Probability of high income for held-out records from a logistic model (saved, reloaded, then scored)."""
    train, test = _vectors(spark, root).randomSplit([0.7, 0.3], SEED)
    model = M.logistic_regression(train, max_iter=100, reg=0.0, threshold=0.5)
    reloaded = M.save_and_reload(model, scratch_path(spark, "census-logistic-model"))
    scored = reloaded.transform(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    _report(spark, "census-logistic", {"loss_history": list(model.summary.objectiveHistory), "test_auc": auc})
    return scored.select("line_no", "label", M.probability_of().alias("probability"), "prediction")


def census_income_svm(spark: SparkSession, root: str) -> DataFrame:
    """Hinge-loss linear classifier of high income on a 70/30 split (saved, reloaded, then scored)."""
    train, test = _vectors(spark, root).randomSplit([0.7, 0.3], SEED)
    model = M.save_and_reload(M.linear_svm(train, max_iter=100), scratch_path(spark, "census-svm-model"))
    scored = model.transform(test).select("line_no", "label", "prediction")
    _report(spark, "census-svm", {"test_error": EV.classification_error(scored).first()["error"]})
    return scored


def _tree_flow(spark, root, classifier, name: str) -> DataFrame:
    train, test = _vectors(spark, root).randomSplit([0.7, 0.3], SEED)
    model = M.indexed_tree_flow(train, classifier)
    scored = model.transform(test).select("line_no", "label",
                                          F.col("predicted_label").cast("double").alias("predicted_label"))
    err = EV.classification_error(scored, "label", "predicted_label").first()["error"]
    _report(spark, name, {"test_error": err, "model": model.stages[2].toDebugString})
    return scored


def census_tree_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Decision-tree income classifier with indexed labels and features; labels restored."""
    return _tree_flow(spark, root, M.tree_classifier(SEED), "census-tree")


def census_forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest (10 trees) income classifier in the indexed flow."""
    return _tree_flow(spark, root, M.forest_classifier(10, SEED), "census-forest")


def census_boosted_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted-tree (10 rounds) income classifier in the indexed flow."""
    return _tree_flow(spark, root, M.gbt_classifier(10, SEED), "census-boosted")


def census_network_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Feed-forward network (34-5-4-2) on standardised features, 60/40 split."""
    train, test = _vectors(spark, root).randomSplit([0.6, 0.4], SEED)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True).fit(train)
    model = M.mlp_classifier(scaler.transform(train), [34, 5, 4, 2], 100, SEED, featuresCol="scaled")
    scored = model.transform(scaler.transform(test)).select("line_no", "label", "prediction")
    _report(spark, "census-network", {"test_accuracy": EV.classification_error(scored).first()["accuracy"]})
    return scored


def census_reduced_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Logistic income model on the first three principal components of the features."""
    train, test = _vectors(spark, root).randomSplit([0.7, 0.3], SEED)
    pipe = Pipeline(stages=[PCA(k=3, inputCol="features", outputCol="pcs"),
                            LogisticRegression(featuresCol="pcs", maxIter=100)]).fit(train)
    scored = pipe.transform(test)
    return scored.select("line_no", "label", vector_to_array("pcs").alias("pc"), "prediction")


def census_cross_validate(spark: SparkSession, root: str) -> DataFrame:
    """Two-fold cross-validated AUC for each logistic regularisation and iteration setting; the best is refitted."""
    v = _vectors(spark, root)
    lr = LogisticRegression()
    grid = [{lr.regParam: r, lr.maxIter: i} for r in (0.1, 0.01) for i in (10, 100)]
    cv = M.cross_validate(v, lr, grid, folds=2, seed=SEED)
    cv.bestModel.write().overwrite().save(scratch_path(spark, "census-cv-best"))
    metrics = list(cv.avgMetrics)
    best = metrics.index(max(metrics))
    rows = [(float(g[lr.regParam]), int(g[lr.maxIter]), float(m), i == best)
            for i, (g, m) in enumerate(zip(grid, metrics))]
    return spark.createDataFrame(rows, "reg_param double, max_iter int, mean_auc double, chosen boolean")


def census_validate_split(spark: SparkSession, root: str) -> DataFrame:
    """Validation RMSE of each linear-regression setting on one 80/20 split; the lowest is chosen."""
    v = _vectors(spark, root)
    lr = LinearRegression()
    grid = [{lr.regParam: r, lr.fitIntercept: b, lr.elasticNetParam: e}
            for r in (0.1, 0.01) for b in (True, False) for e in (0.0, 0.5, 1.0)]
    tvs = M.validate_split(v, lr, grid, ratio=0.8, seed=SEED)
    metrics = list(tvs.validationMetrics)
    best = metrics.index(min(metrics))
    rows = [(float(g[lr.regParam]), bool(g[lr.fitIntercept]), float(g[lr.elasticNetParam]), float(m), i == best)
            for i, (g, m) in enumerate(zip(grid, metrics))]
    return spark.createDataFrame(
        rows, "reg_param double, fit_intercept boolean, elastic_net double, rmse double, chosen boolean")


_LABEL_SQL = (f"regexp_replace(regexp_replace(f[15], '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'), "
              "'\\.$', '')")

CENSUS_ENCODE_SQL = f"""
WITH s AS (SELECT line_no, string_split(line, ', ') AS f FROM census_lines),
c AS (SELECT line_no, f, {_LABEL_SQL} AS lab FROM s WHERE len(f) >= 15)
SELECT line_no, [
  f[1]::DOUBLE, f[3]::DOUBLE, f[5]::DOUBLE,
  {', '.join(f"(f[6] = '{v}')::INT::DOUBLE" for v in MARITAL)},
  {', '.join(f"(f[7] = '{v}')::INT::DOUBLE" for v in OCCUPATION)},
  {', '.join(f"(f[9] = '{v}')::INT::DOUBLE" for v in RACE)},
  {', '.join(f"(f[10] = '{v}')::INT::DOUBLE" for v in SEX)},
  f[11]::DOUBLE, f[12]::DOUBLE, f[13]::DOUBLE] AS features,
  CASE WHEN lab = '>50K' THEN 1.0 ELSE 0.0 END AS label
FROM c
WHERE lab IN ('<=50K', '>50K')
  AND {' AND '.join(f"regexp_full_match(f[{i}], '-?[0-9]+(\\.[0-9]+)?')" for i in (1, 3, 5, 11, 12, 13))}
  AND f[6] IN ({', '.join(f"'{v}'" for v in MARITAL)}) AND f[7] IN ({', '.join(f"'{v}'" for v in OCCUPATION)})
  AND f[9] IN ({', '.join(f"'{v}'" for v in RACE)}) AND f[10] IN ({', '.join(f"'{v}'" for v in SEX)})
"""

CENSUS_PARSE_SQL = f"""
WITH s AS (SELECT line_no, string_split(line, ', ') AS f FROM census_lines),
c AS (SELECT line_no, f, {_LABEL_SQL} AS lab FROM s WHERE len(f) >= 15)
SELECT line_no,
  {', '.join(
      (f"CAST(nullif(f[{i + 1}], '?') AS INTEGER) AS {n}" if n in NUMERIC else f"nullif(f[{i + 1}], '?') AS {n}")
      for i, n in enumerate(FIELDS))},
  lab AS income, CASE WHEN lab = '>50K' THEN 1 ELSE 0 END AS label
FROM c
WHERE lab IN ('<=50K', '>50K')
  AND {' AND '.join(f"(f[{FIELDS.index(n) + 1}] = '?' OR regexp_full_match(f[{FIELDS.index(n) + 1}], '-?[0-9]+'))"
                    for n in NUMERIC)}
"""

_ENC = f"(SELECT label, features[{EDUCATION_SLOT + 1}] AS score FROM ({CENSUS_ENCODE_SQL}))"

CENSUS_CONFUSION_MATRIX_SQL = f"""
WITH e AS (SELECT label::INT AS label, (score >= {HIGH_EDUCATION})::INT AS prediction FROM {_ENC}),
c AS (SELECT label, prediction, count(*) AS n FROM e GROUP BY 1, 2),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE label = prediction) AS ok FROM e)
SELECT c.label, c.prediction, c.n AS count,
  (SELECT CASE WHEN count(*) FILTER (WHERE e.label <> c.prediction) = 0 THEN NULL ELSE
     (count(*) FILTER (WHERE e.prediction = c.prediction AND e.label <> c.prediction))::DOUBLE
     / count(*) FILTER (WHERE e.label <> c.prediction) END FROM e) AS class_fpr,
  t.ok::DOUBLE / t.total AS accuracy
FROM c, t
"""

CENSUS_BEST_F1_THRESHOLD_SQL = f"""
WITH e AS {_ENC},
t AS (SELECT DISTINCT score::DOUBLE AS threshold FROM e),
m AS (SELECT t.threshold,
        (SELECT count(*) FILTER (WHERE label = 1 AND score >= t.threshold)::DOUBLE
                / count(*) FILTER (WHERE score >= t.threshold) FROM e) AS precision,
        (SELECT count(*) FILTER (WHERE label = 1 AND score >= t.threshold)::DOUBLE
                / nullif(count(*) FILTER (WHERE label = 1), 0) FROM e) AS recall
      FROM t),
f AS (SELECT threshold, precision, coalesce(recall, 0.0) AS recall,
        CASE WHEN precision + coalesce(recall, 0.0) > 0
             THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM m)
SELECT threshold, precision, recall, f1,
       row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS best FROM f
"""

CENSUS_ROC_CURVE_SQL = f"""
WITH e AS {_ENC},
t AS (SELECT DISTINCT score::DOUBLE AS threshold FROM e UNION ALL SELECT 'infinity'::DOUBLE),
p AS (SELECT t.threshold,
        (SELECT count(*) FILTER (WHERE label <> 1 AND score >= t.threshold)::DOUBLE
                / count(*) FILTER (WHERE label <> 1) FROM e) AS fpr,
        (SELECT count(*) FILTER (WHERE label = 1 AND score >= t.threshold)::DOUBLE
                / count(*) FILTER (WHERE label = 1) FROM e) AS tpr FROM t),
s AS (SELECT *, lag(fpr) OVER w AS pf, lag(tpr) OVER w AS pt, lead(fpr) OVER w AS nf FROM p
      WINDOW w AS (ORDER BY fpr, tpr, threshold DESC))
SELECT threshold, fpr, tpr,
  sum(coalesce((fpr - pf) * (tpr + pt) / 2, 0) + CASE WHEN nf IS NULL THEN (1 - fpr) * (1 + tpr) / 2 ELSE 0 END)
    OVER () AS auc
FROM s
"""

CENSUS_VECTOR_TRANSFORMS_SQL = f"""
WITH e AS (SELECT line_no, features AS x FROM ({CENSUS_ENCODE_SQL})),
n AS (SELECT line_no, x, list_sum(list_transform(x, lambda v: abs(v))) AS s1,
             list_max(list_transform(x, lambda v: abs(v))) AS sm FROM e)
SELECT line_no,
  CASE WHEN s1 = 0 THEN x ELSE list_transform(x, lambda v: v / s1) END AS l1,
  CASE WHEN sm = 0 THEN x ELSE list_transform(x, lambda v: v / sm) END AS linf,
  list_transform(x, lambda v: CASE WHEN v > 0.5 THEN 1.0 ELSE 0.0 END) AS binary,
  [{', '.join(f"x[{i + 1}]" for i in NUMERIC_SLOTS)}] AS numeric
FROM n
"""
