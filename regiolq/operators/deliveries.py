"""Deliveries: which raw rows are current.

A delivery is the set of rows that share one base file name and one arrival
time. A file may be delivered again later (same base name, possibly another
folder) with a corrected full copy of its year; only the latest delivery of a
base name counts.

The manifest has one row per delivery, so it is as small as the number of
delivered files. It is computed with one aggregate over two dictionary-encoded
columns, checked for size and broadcast back onto the rows; the rows
themselves are never shuffled to find their delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiolq.functions.codes import base_name, year_from_filename
from regiolq.sizing import bounded_broadcast

# Most deliveries a manifest may hold and still be broadcast.
MAX_DELIVERIES = 1_000_000


def delivery_manifest(layouts: dict[str, DataFrame]) -> DataFrame:
    """One row per delivery of the given raw tables, keyed by layout name.

    Columns: source_path, delivered_at, file_name, ano, layout, linhas, vigente.
    ``vigente`` is true when no delivery with the same base name, in any of the
    tables, arrived later.
    """
    parts = [
        df.groupBy("source_path", "delivered_at")
        .agg(F.count(F.lit(1)).alias("linhas"))
        .withColumn("layout", F.lit(layout))
        for layout, df in layouts.items()
    ]
    m = parts[0]
    for p in parts[1:]:
        m = m.unionByName(p)
    m = m.withColumn("file_name", base_name("source_path"))
    latest = F.max("delivered_at").over(Window.partitionBy("file_name"))
    return m.select(
        "source_path",
        "delivered_at",
        "file_name",
        year_from_filename("file_name").alias("ano"),
        "layout",
        "linhas",
        (F.col("delivered_at") == latest).alias("vigente"),
    )


def current_deliveries(manifest: DataFrame) -> DataFrame:
    """The deliveries that count, size-checked for broadcasting.

    The result is persisted: it is tiny, and the size check and every later
    join read the same copy.
    """
    cur = manifest.where("vigente").select(
        "source_path", "delivered_at", "file_name", F.col("ano").alias("ano_arquivo"), "layout"
    ).persist()
    return bounded_broadcast(cur, MAX_DELIVERIES, "delivery manifest")


def superseded_deliveries(manifest: DataFrame, earliest: bool = True) -> DataFrame:
    """For every base name, its earliest delivery (the state before any
    correction); with ``earliest=False`` the latest, as ``current_deliveries``."""
    w = Window.partitionBy("file_name")
    pick = F.min if earliest else F.max
    chosen = manifest.withColumn("_pick", pick("delivered_at").over(w)).where(
        F.col("delivered_at") == F.col("_pick")
    )
    cur = chosen.select(
        "source_path", "delivered_at", "file_name", F.col("ano").alias("ano_arquivo"), "layout"
    ).persist()
    return bounded_broadcast(cur, MAX_DELIVERIES, "delivery manifest")


def rows_of(raw: DataFrame, deliveries: DataFrame, layout: str) -> DataFrame:
    """Rows of ``raw`` that belong to ``deliveries``, with their
    ``file_name`` and ``ano_arquivo`` (the year in the file name).

    An equi-join on the raw (source_path, delivered_at) columns against the
    broadcast manifest, so the file attributes are computed once per
    delivery instead of once per row.
    """
    d = deliveries.where(F.col("layout") == layout).drop("layout")
    return raw.join(d, ["source_path", "delivered_at"], "inner")


# Equivalent DuckDB SQL over the raw tables: the deliveries and
# which of them count. Used by the tests to check the Spark plan.
DELIVERIES_CTE = r"""
deliveries AS (
    SELECT source_path, delivered_at, regexp_extract(source_path, '[^/]*$') AS file_name,
           'txt' AS layout, count(*) AS linhas
    FROM estb_txt GROUP BY source_path, delivered_at
    UNION ALL
    SELECT source_path, delivered_at, regexp_extract(source_path, '[^/]*$') AS file_name,
           'csv' AS layout, count(*) AS linhas
    FROM estb_csv GROUP BY source_path, delivered_at
),
current_deliveries AS (
    SELECT * FROM deliveries
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY file_name)
)"""

DELIVERY_MANIFEST_SQL = (
    "WITH"
    + DELIVERIES_CTE
    + r"""
SELECT source_path, delivered_at, file_name,
       TRY_CAST(NULLIF(regexp_extract(file_name, '(\d{4})\.[^.]*$', 1), '') AS INTEGER) AS ano,
       layout, linhas,
       delivered_at = max(delivered_at) OVER (PARTITION BY file_name) AS vigente
FROM deliveries"""
)
