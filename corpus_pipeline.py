"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept and writes its result as Parquet under ``spark.checkpoint.dir``. All but
the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import jobs
from skein.llm.bpe import default_tokenizer
from skein.llm.line_dedup import remove_repeated_chunks
from skein.llm.packing import pack_documents
from skein.llm.quality import score_quality
from skein.llm.shingle_join import among, join_similar
from skein.session import checkpoint_root, scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network takes for junk."""
    scored = score_quality(docs, jobs.quality_network(spark, sf_dir), into="_score")
    return scored.where(F.col("_score") >= jobs.GOOD).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents have. Documents of which nothing is left go."""
    checkpoint_root(spark)
    cut = remove_repeated_chunks(docs).where("removed_chars is null or removed_chars = 0 or trim(text) <> ''")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and all without an id. Of rows that
    repeat both id and text, one stays."""
    spare = join_similar(docs, percent=80, words=5).where("doc_id <> component_id").select("doc_id").distinct().checkpoint()
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    # only rows that may have to go are shuffled
    doubtful = among(spare.unionByName(repeated), "doc_id")
    kept = docs.where(doubtful).join(spare, "doc_id", "left_anti").withColumn("_text_hash", F.xxhash64("text"))
    kept = kept.dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)
    return docs.where(~doubtful).unionByName(kept)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("repeated passages", cut_repeats),
    ("near duplicates", keep_one_of_similar),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
