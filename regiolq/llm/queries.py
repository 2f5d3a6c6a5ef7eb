"""Each operator applied to the tables of a data folder: (spark, folder) -> rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolq.llm import (
    bpe, cover_tree, language, near_copies, packing, projected_search, secret_scan, toxicity,
)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def byte_bpe() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_and_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    return bpe.round_trip_digests(table(spark, base_dir, "documents"), byte_bpe())


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords, access keys and tokens left in documents."""
    return secret_scan.secret_report(table(spark, base_dir, "documents"))


def held_out(parts: int, part: int) -> Column:
    """Documents kept from training: one part by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, base_dir, "documents")
    kept = held_out(4, 2)
    model = language.Model.train(docs.where(~kept))
    return language.label(docs.select("doc_id", "text"), model).select("doc_id", kept.alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    kept = held_out(5, 0)
    model = toxicity.Model.train(docs.where(~kept), table(spark, base_dir, "labels").where(~kept))
    return toxicity.score(docs, model).select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents packed into sequences of 1024 tokens, similar ones together."""
    pieces = packing.pack(table(spark, base_dir, "documents"), byte_bpe())
    return pieces.withColumn("token_ids", F.crc32("token_ids")).withColumnRenamed("token_ids", "ids_crc32")


def group_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that share at least 85 % of their three-word shingles."""
    return near_copies.group_near_copies(table(spark, base_dir, "documents"), width=3, percent=85)


def link_similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.95, whatever their labels."""
    return cover_tree.link_similar(table(spark, base_dir, "embeddings"), cosine=0.95)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, base_dir, "embeddings")
    return projected_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)
