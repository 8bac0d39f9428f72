"""Evaluation tables: error rates, confusion counts, ROC points, F-measure by threshold, regression metrics.

Curves are computed from per-score aggregates: rows are first grouped by score (a
partial aggregate), so the ordered pass that follows runs over one row per distinct
score rather than over the data. That pass is dealt out by ranges of the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.session import checkpoint_root


def classification_error(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``accuracy`` and ``error``."""
    acc = F.avg((F.col(label) == F.col(prediction)).cast("double"))
    return df.agg(acc.alias("accuracy")).select("accuracy", (1 - F.col("accuracy")).alias("error"))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``label, prediction, count, class_fpr, accuracy``.

    ``class_fpr`` is the false-positive rate of the class named by ``prediction``: rows
    predicted as that class whose label differs, over rows whose label differs from it.
    """
    cells = df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("count"))
    total = cells.agg(F.sum("count")).first()[0] or 0
    by_label = cells.groupBy(label).agg(F.sum("count").alias("_lab"))
    fp = cells.where(F.col(label) != F.col(prediction)).groupBy(prediction).agg(F.sum("count").alias("_fp"))
    correct = cells.where(F.col(label) == F.col(prediction)).agg(F.sum("count")).first()[0] or 0
    neg = by_label.select(F.col(label).alias(prediction), (F.lit(total) - F.col("_lab")).alias("_neg"))
    classes = cells.select(prediction).distinct()
    rates = (classes.join(fp, prediction, "left").join(neg, prediction, "left")
             .select(prediction, F.when(F.coalesce("_neg", F.lit(total)) > 0,
                                        F.coalesce("_fp", F.lit(0)) / F.coalesce("_neg", F.lit(total)))
                     .alias("class_fpr")))
    return cells.join(rates, prediction, "left").select(
        label, prediction, "count", F.col("class_fpr").cast("double"),
        F.lit(correct / total if total else None).cast("double").alias("accuracy"))


def _score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("p"), F.count(F.when(F.col(label) != 1, 1)).alias("n"))


def running_sums(df: DataFrame, order: Column, sums: dict[str, str]) -> tuple[DataFrame, dict[str, int]]:
    """Add running sums of whole numbers in the given order, and return them with the totals.

    ``sums`` maps columns to new names. Rows are dealt out by ranges of ``order`` and saved; each range starts from the
    sum of those before it, so no task sees all rows. The order must have no ties.
    """
    checkpoint_root(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    # one row for each range
    each = {r["_part"]: r for r in ranged.groupBy("_part").agg(*[F.sum(c).alias(c) for c in sums]).collect()}
    starts, total = [], dict.fromkeys(sums, 0)
    for part in range(max(each, default=0) + 1):
        starts.append(tuple(total.values()))
        total = {c: n + (each[part][c] if part in each else 0) for c, n in total.items()}
    before = F.lit([x for start in starts for x in start]).cast("array<bigint>")
    w = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = {name: F.sum(c).over(w) + F.get(before, F.col("_part") * len(sums) + k) for k, (c, name) in enumerate(sums.items())}
    return ranged.withColumns(run).drop("_part"), total


def roc_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """``threshold, fpr, tpr, auc``: one point per distinct score plus a first point at +infinity.

    A rate is 0 where no row has its label.
    """
    points, total = running_sums(_score_counts(df, label, score), F.desc("threshold"), {"p": "tp", "n": "fp"})
    pos, neg = total["p"], total["n"]
    if pos and neg:
        # twice the area below each step, in whole numbers
        twice = points.agg(F.sum(F.col("n") * (2 * F.col("tp") - F.col("p")).cast("decimal(19,0)"))).first()[0]
        auc = float(twice) / (2 * pos * neg)
    else:
        auc = 0.0 if neg else 1.0 if pos else 0.5
    rates = points.select("threshold", (F.col("fp") / max(neg, 1)).alias("fpr"), (F.col("tp") / max(pos, 1)).alias("tpr"))
    start = df.sparkSession.createDataFrame([(float("inf"), 0.0, 0.0)], rates.schema)
    return start.unionByName(rates).withColumn("auc", F.lit(auc))


def threshold_f1(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """``threshold, precision, recall, f1, best`` for predicting positive when ``score >= threshold``.

    ``best`` marks the greatest F-measure, ties going to the higher threshold.
    """
    points, total = running_sums(_score_counts(df, label, score), F.desc("threshold"), {"p": "tp", "n": "fp"})
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    m = points.select("threshold", precision.alias("precision"), (F.col("tp") / max(total["p"], 1)).alias("recall"))
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    m = m.withColumn("f1", f1)
    best = m.agg(F.max(F.struct("f1", "threshold"))).first()[0]
    return m.withColumn("best", F.col("threshold").eqNullSafe(F.lit(best and best["threshold"])))


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``rows, mse, rmse, mae, r2`` (``rmse`` is the square root of ``mse``)."""
    r = F.col(label) - F.col(prediction)
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.avg(r * r).alias("mse"), F.avg(F.abs(r)).alias("mae"),
                   F.var_pop(label).alias("var"))
    return stats.select("rows", "mse", F.sqrt("mse").alias("rmse"), "mae",
                        (1 - F.col("mse") / F.col("var")).alias("r2"))
