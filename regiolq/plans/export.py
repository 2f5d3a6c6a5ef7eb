"""Delivering the warehouse to an external relational database over JDBC.

The caller supplies the connection (URL and properties such as user,
password and driver). Dimensions go first, parents before children, then
the six facts with their surrogate ids; each table is appended by parallel
JDBC writers (``numPartitions``) in batches, then counted back from the
target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolq.operators import analytics as A
from regiolq.operators import quotient as Q

# Parallel connections and rows per insert batch.
JDBC_WRITERS = 8
JDBC_BATCH = 10_000


def export_tables(dimensions: dict[str, DataFrame], all_lq: DataFrame) -> dict[str, DataFrame]:
    """Tables to deliver, in load order: dimensions, then facts with ids."""
    ids = A.surrogate_ids(all_lq)
    lq = all_lq.join(ids, Q.GRAIN_KEYS)
    out = dict(dimensions)
    for grain, name in Q.FACT_TABLES.items():
        g, _ = grain
        fact = Q.as_fact(lq.withColumnRenamed("id", "_id"), *grain)
        keyed = lq.where((F.col("nivel_geo") == grain[0]) & (F.col("nivel_setor") == grain[1])).select(
            "ano", F.col("id_regiao").alias(Q.REGION_LEVELS[g]), F.col("setor").alias(grain[1]), "id"
        )
        out[name] = keyed.join(fact, ["ano", Q.REGION_LEVELS[g], grain[1]]).select("id", *fact.columns)
    return out


def export_jdbc(
    spark: SparkSession, tables: dict[str, DataFrame], url: str, properties: dict[str, str]
) -> DataFrame:
    """Append every table to the database at ``url`` in order and report the
    rows read back from each target table: table_name, rows."""
    counts = []
    for name, df in tables.items():
        (
            df.write.mode("append")
            .option("numPartitions", JDBC_WRITERS)
            .option("batchsize", JDBC_BATCH)
            .jdbc(url, name, properties=properties)
        )
        back = spark.read.jdbc(url, name, properties=properties).count()
        counts.append((name, back))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
