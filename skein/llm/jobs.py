"""Jobs over a folder of tables: each runs one operator on its whole table and returns a row per item."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import bpe, html_text, language, line_dedup, nearest, packing, phrases, quality, shingle_join, token_counts
from skein.session import checkpoint_root

#: A text is good at this probability or more.
GOOD = 0.3


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def _held_out(folds: int = 5, fold: int = 0) -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_network(spark: SparkSession, root: str) -> quality.ByteNetwork:
    """The network fitted on labelled documents, without the fifth that is held out."""
    labels = _read(spark, root, "labels").where(~_held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return quality.fit_quality(_read(spark, root, "documents"), labels)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good, with whether its label was held out from learning."""
    docs = quality.score_quality(_read(spark, root, "documents").select("doc_id", "text"), quality_network(spark, root))
    return docs.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    return nearest.nearest(_read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 90 % of their three-word shingles."""
    return shingle_join.join_similar(_read(spark, root, "documents"), percent=90, words=3)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, root, "documents"), bpe.default_tokenizer())


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that earlier ones have."""
    return line_dedup.remove_repeated_chunks(_read(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document under the unigram scores of the public piece vocabulary."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_read(spark, root, "documents").select("doc_id", "text"), pieces).drop("text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    pages = html_text.extract_text(_read(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    path = bpe.default_tokenizer()
    docs = bpe.decode(bpe.encode(_read(spark, root, "documents").select("doc_id", "text"), path), path)
    return docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, with whether it was held out from learning."""
    docs, held_out = _read(spark, root, "documents"), _held_out(4, 2)
    found = language.predict_languages(docs.select("doc_id", "text"), language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 set phrases of each language that exceed chance most."""
    return phrases.best_phrases(phrases.frequent_phrases(_read(spark, root, "documents")))
