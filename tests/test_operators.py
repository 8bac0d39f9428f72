"""General operators on small tables built here, including odd rows (nulls, repeats, empty strings)."""

from pyspark.sql import functions as F
from skein.sources import files


def test_csv_quotes_every_field(spark, scratch):
    df = spark.createDataFrame([("a,b", 'say "hi"', 1)], "x string, y string, n int")
    files.write_csv(df, f"{scratch}/c")
    raw = spark.read.text(f"{scratch}/c").first().value
    assert raw == '"a,b","say ""hi""","1"'
    back = files.read_csv(spark, f"{scratch}/c", "x string, y string, n int")
    assert back.first() == df.first()


def test_parquet_modes(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "v int")
    p = f"{scratch}/p"
    files.write_parquet(df, p)
    files.write_parquet(df, p, "append")
    assert spark.read.parquet(p).count() == 4
    files.write_parquet(df, p, "overwrite")
    assert spark.read.parquet(p).count() == 2
    try:
        files.write_parquet(df, p)
        raise AssertionError("an existing path must be refused")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "PATH_ALREADY_EXISTS" in str(exc)


def test_partitioned_read_and_dynamic_overwrite(spark, scratch):
    df = spark.createDataFrame([("2026-03-01", 1), ("2026-03-02", 2)], "day string, v int")
    p = f"{scratch}/parts"
    files.write_partitions(df, p, ["day"])
    files.write_partitions(spark.createDataFrame([("2026-03-02", 5)], df.schema), p, ["day"])
    got = {(str(r.day), r.v) for r in files.read_partitioned(spark, p).collect()}
    assert got == {("2026-03-01", 1), ("2026-03-02", 5)}


def test_json_lenient_and_typed(spark, scratch):
    # Made-up hit records for the test; the second is truncated on purpose.
    raw = spark.createDataFrame([('{"cid": "c1", "method": "View"}',), ('{"cid": "c2", ',),
                                 ('{"method": "Order"}',)], "value string")
    out = files.parse_json_lenient(raw, "value", "cid string, method string, n long", ["cid"],
                                   {"n": F.lit(0).cast("long")})
    assert [tuple(r) for r in out.collect()] == [("c1", "View", 0)]
    files.write_json(out, f"{scratch}/j")
    assert files.read_json_typed(spark, f"{scratch}/j", "cid string, method string, n long").count() == 1


def test_sequence_file_and_avro_round_trips(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "key string, value int")
    files.write_sequence_file(df, f"{scratch}/seq", "key", "value")
    assert sorted(tuple(r) for r in files.read_sequence_file(spark, f"{scratch}/seq").collect()) == [("a", 1), ("b", 2)]
    nested = spark.createDataFrame([(1, ("x", [1, 2]))], "id long, s struct<a:string,b:array<int>>")
    files.write_avro(nested, f"{scratch}/avro")
    assert files.read_avro(spark, f"{scratch}/avro").first() == nested.first()


def test_libsvm_and_dense_vectors(spark, scratch):
    with open(f"{scratch}/s.txt", "w") as fh:
        fh.write("1 1:0.5 3:2.0\n0 2:1.0\n")
    d = files.read_libsvm(spark, f"{scratch}/s.txt", num_features=5).collect()
    assert d[0].features.size == 5 and d[0].features[2] == 2.0
    with open(f"{scratch}/d.txt", "w") as fh:
        fh.write("1 0.5 2\n[0, 1.5, 3]\n")
    v = files.read_dense_vectors(spark, f"{scratch}/d.txt", "first").collect()
    assert [r.label for r in v] == [1.0, 0.0] and list(v[1].features) == [1.5, 3.0]


def test_sql_stage_and_column_stage(spark, scratch):
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import SQLTransformer

    from skein.operators.models import ColumnExpression

    df = spark.createDataFrame([(1, 3), (2, 5)], "a int, b int")
    stage = SQLTransformer(statement="SELECT a + b AS s, a * b AS p FROM __THIS__")
    assert [tuple(r) for r in stage.transform(df).collect()] == [(4, 3), (7, 10)]
    model = Pipeline(stages=[ColumnExpression("a", "twice", "__INPUT__ * 2")]).fit(df)
    model.write().overwrite().save(f"{scratch}/m")
    assert [r.twice for r in PipelineModel.load(f"{scratch}/m").transform(df).collect()] == [2, 4]


def test_roc_curve_with_one_label_only(spark):
    from skein.operators.evaluation import roc_curve

    rows = roc_curve(spark.createDataFrame([(1, 0.5), (1, 0.7)], "label int, score double")).collect()
    assert len(rows) == 3 and all(r.fpr == 0 for r in rows)


def test_roc_curve_with_many_scores(spark):
    import numpy as np

    from skein.operators.evaluation import roc_curve, threshold_f1

    df = spark.range(1_000_000).select(F.expr("int(xxhash64(id) % 3 = 0 or id % 1000 < 300)").alias("label"), (F.col("id") * 0.001).alias("score"))
    label = df.toPandas()["label"].to_numpy()[::-1]
    tp, fp = np.cumsum(label), np.cumsum(1 - label)
    got = roc_curve(df).toPandas().sort_values("threshold", ascending=False)
    assert len(got) == len(label) + 1
    assert np.allclose(got["tpr"][1:], tp / tp[-1]) and np.allclose(got["fpr"][1:], fp / fp[-1])
    assert abs(got["auc"].iloc[0] - np.trapezoid(np.r_[0, tp / tp[-1]], np.r_[0, fp / fp[-1]])) < 1e-9
    best = threshold_f1(df).where("best").collect()
    f1 = 2 * tp / (tp + fp + tp[-1])
    assert len(best) == 1 and abs(best[0].f1 - f1.max()) < 1e-12
