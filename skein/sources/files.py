"""File, catalog and database readers and writers.

Readers take declared schemas where the format allows, so no inference job runs and
the scan reads only the columns a plan uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


# ---------------------------------------------------------------- text

def read_text(spark: SparkSession, path: str | Sequence[str], with_file: bool = False) -> DataFrame:
    """One row per line: ``value`` (and ``file`` when asked)."""
    df = spark.read.text(path if isinstance(path, str) else list(path))
    return df.select("value", F.col("_metadata.file_name").alias("file")) if with_file else df


def write_text(df: DataFrame, path: str, cols: Sequence[str] | None = None, sep: str = " ",
               mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write one line per row, joining ``cols`` with ``sep``."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in (cols or df.columns)]).alias("value")
    (df.select(line, *partition_by).write.mode(mode).partitionBy(*partition_by).text(path))


def read_delimited(spark: SparkSession, path: str, sep: str, schema: StructType | str) -> DataFrame:
    """Split lines on a literal or regex separator into typed columns.

    Bad numbers become null (``try_cast``) instead of failing the job.
    """
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    parts = F.split(F.col("value"), sep)
    return spark.read.text(path).select(*[
        F.try_element_at(parts, F.lit(i + 1)).try_cast(f.dataType).alias(f.name) if f.dataType.simpleString() != "string"
        else F.trim(F.try_element_at(parts, F.lit(i + 1))).alias(f.name)
        for i, f in enumerate(st.fields)
    ])


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = False) -> DataFrame:
    """Quoted CSV, one record per line; a doubled quote inside a field is one quote."""
    return spark.read.schema(schema).option("header", header).option("escape", '"').csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write every field quoted, with quotes inside fields doubled."""
    df.write.mode(mode).option("quoteAll", True).option("escape", '"').csv(path)


# ---------------------------------------------------------------- JSON

def read_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with an inferred, possibly nested schema (integers become long)."""
    return spark.read.json(path)


def read_json_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON lines with a declared schema."""
    return spark.read.schema(schema).json(path)


def parse_json_lenient(raw: DataFrame, col: str, schema: StructType | str, required: Sequence[str],
                       defaults: dict[str, Column] | None = None) -> DataFrame:
    """Parse a text column of JSON; drop malformed records and those missing a required field."""
    parsed = raw.select(F.from_json(F.col(col), schema).alias("_j")).select("_j.*")
    for r in required:
        parsed = parsed.where(F.col(r).isNotNull())
    for name, value in (defaults or {}).items():
        parsed = parsed.withColumn(name, F.coalesce(F.col(name), value))
    return parsed


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).json(path)


# ---------------------------------------------------------------- Parquet, partitions, catalog

def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """``append`` adds rows, ``overwrite`` replaces, ``errorifexists`` refuses an existing path."""
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)


def read_partitioned(spark: SparkSession, root: str, fmt: str = "parquet", base_path: str | None = None) -> DataFrame:
    """Read a ``key=value`` directory tree; the keys become columns."""
    reader = spark.read.format(fmt)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.load(root)


def write_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))


def load_table(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append rows to a catalog table, creating it if absent."""
    df.write.mode("append").saveAsTable(name)


def read_table(spark: SparkSession, name: str, where: Column | None = None) -> DataFrame:
    """Scan a catalog table, optionally one partition of it."""
    df = spark.table(name)
    return df if where is None else df.where(where)


def write_table_partition(df: DataFrame, name: str, by: Sequence[str], path: str | None = None) -> None:
    """Add partitions to a partitioned catalog table, replacing those in ``df`` and keeping all others.

    The table is created if absent, under ``path`` if that is given.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        writer = df.write.partitionBy(*by).format("parquet")
        (writer.option("path", path) if path else writer).saveAsTable(name)
        return
    # inserting into a table heeds only the session's setting
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, before)


def snapshot_records(df: DataFrame, path: str) -> DataFrame:
    """Save typed (possibly nested) records and read them back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- other formats

def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Nested Avro records as a table."""
    return spark.read.format(AVRO_FORMAT).load(path)


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).format(AVRO_FORMAT).save(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Sparse labelled vectors; pin ``num_features`` to keep train and test widths equal."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def read_dense_vectors(spark: SparkSession, path: str, label_pos: str | None = "first") -> DataFrame:
    """Space-separated or bracketed numbers per line; the label is first, last or absent."""
    from pyspark.ml.functions import array_to_vector

    nums = F.transform(
        F.filter(F.split(F.regexp_replace(F.col("value"), r"[\[\],]", " "), r"\s+"), lambda s: s != ""),
        lambda s: s.cast("double"))
    lines = spark.read.text(path).where(F.trim("value") != "").select(nums.alias("x"))
    if label_pos == "first":
        return lines.select(F.col("x")[0].alias("label"), array_to_vector(F.slice("x", 2, F.size("x") - 1)).alias("features"))
    if label_pos == "last":
        return lines.select(F.element_at("x", -1).alias("label"),
                            array_to_vector(F.slice("x", 1, F.size("x") - 1)).alias("features"))
    return lines.select(array_to_vector("x").alias("features"))


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Hadoop SequenceFile of key/value pairs (no DataFrame reader exists for this format)."""
    return spark.sparkContext.sequenceFile(path).toDF([key, value])


def write_sequence_file(df: DataFrame, path: str, key: str, value: str, gzip: bool = True) -> None:
    codec = "org.apache.hadoop.io.compress.GzipCodec" if gzip else None
    df.select(key, value).rdd.map(tuple).saveAsSequenceFile(path, codec)


def read_jdbc(spark: SparkSession, url: str, table: str, props: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=props or {})


def read_jdbc_range(spark: SparkSession, url: str, table: str, col: str, lo: int, hi: int, n: int,
                    props: dict | None = None) -> DataFrame:
    """Parallel scan of the inclusive key range ``lo..hi``.

    The partition bounds only split the work; the ``between`` filter does the filtering.
    """
    df = spark.read.jdbc(url, table, column=col, lowerBound=lo, upperBound=hi + 1, numPartitions=n,
                         properties=props or {})
    return df.where(F.col(col).between(lo, hi))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", props: dict | None = None) -> None:
    df.write.jdbc(url, table, mode=mode, properties=props or {})
