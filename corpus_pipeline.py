"""From raw documents to packed training sequences, stage by stage.

Each stage reads the documents that its predecessor kept, as a table in the
shared checkpoint folder, so a failure repeats one stage only. All stages but
the last return the columns they were given.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolq.llm import language, near_copies, packing, secret_scan, toxicity
from regiolq.llm.queries import byte_bpe, table


def kept_rows(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows whose text ``judge`` gives the wanted marks, with their own
    columns. These travel in one field, so the marks can't replace any."""
    others = [c for c in docs.columns if c != "text"]
    marked = judge(docs.select("text", F.struct(*(F.col(f"`{c}`") for c in others)).alias("others"))).where(condition)
    return marked.select(*("text" if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language: null, empty, or no letter."""
    model = language.Model.train(docs)
    return kept_rows(docs, lambda texts: language.label(texts, model), f"lang_pred <> '{language.UNDETERMINED}'")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.Model.train(docs, table(spark, sf_dir, "labels"))
    return kept_rows(docs, lambda texts: toxicity.score(texts, model), "score < 0.5")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word
    shingles. Rows that share an id are judged each by its own text."""
    if docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        copies = near_copies.group_near_copies(docs).where("NOT kept").select("doc_id").distinct()
        return docs.join(copies, "doc_id", "left_anti")
    # Numbers in the order of the ids stand for each id with its text.
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    marked = docs.select("doc_id", digest.alias("digest"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    own = marked.where("doc_id IS NOT NULL").select("doc_id", "digest").distinct().orderBy("doc_id", "digest")
    numbers = own.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    marked = marked.join(numbers, ["doc_id", "digest"], "left").checkpoint()
    copies = near_copies.group_near_copies(marked.select(F.col("number").alias("doc_id"), "row.text")).where("NOT kept")
    kept = marked.join(copies.select(F.col("doc_id").alias("number")).distinct(), "number", "left_anti")
    single = kept.where("number IS NOT NULL").dropDuplicates(["number"])
    return single.unionByName(kept.where("number IS NULL")).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the text; every document stays."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, similar documents together."""
    return packing.pack(docs, byte_bpe())


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    docs, folder = table(spark, sf_dir, "documents"), f"{shared}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
