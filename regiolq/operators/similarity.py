"""Peer regions: for each microregion and year, the five microregions with
the most similar section mix (cosine of the share vectors).

Plan: a cosine doesn't depend on a vector's length, so section counts stand
for shares; their dot products are whole numbers, the same in any order. The
year's candidate list (every microregion with rows, bounded by the geography)
is gathered into one array per year and broadcast if it is small. Each
region's row then scores all candidates with built-in array functions and
keeps only its best five, so no pair rows are ever produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most candidates (years x microregions) that are broadcast.
MAX_CANDIDATE_ROWS = 100_000
# Similarities that differ only after so many decimals are ties.
TIE_DECIMALS = 14


def _dot(a, b):
    """Dot product of two arrays of whole numbers."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def section_counts(cells: DataFrame, region: str = "id_microrregiao") -> DataFrame:
    """ano, region, v (rows per section, in the order of the year's sections), norm."""
    c = cells.groupBy("ano", region, "secao").agg(F.sum("n").cast("long").alias("n"))
    sections = c.groupBy("ano").agg(F.array_sort(F.collect_set("secao")).alias("secoes"))
    v = c.groupBy("ano", region).agg(F.map_from_entries(F.collect_list(F.struct("secao", "n"))).alias("m")).join(sections, "ano")
    dense = F.transform("secoes", lambda s: F.coalesce(F.try_element_at("m", s), F.lit(0).cast("long")))
    return v.select("ano", region, dense.alias("v")).withColumn("norm", F.sqrt(_dot(F.col("v"), F.col("v"))))


def peer_regions(cells: DataFrame, k: int = 5, region: str = "id_microrregiao") -> DataFrame:
    """ano, id_microrregiao, rank, id_par, similaridade."""
    vec = section_counts(cells, region).persist()
    cands = vec.groupBy("ano").agg(F.collect_list(F.struct(F.col(region).alias("id"), "v", "norm")).alias("cands"))
    if vec.count() <= MAX_CANDIDATE_ROWS:
        cands = F.broadcast(cands)
    scored = vec.join(cands, "ano").select(
        "ano",
        region,
        F.transform(
            F.filter("cands", lambda c: c["id"] != F.col(region)),
            lambda c: F.struct(
                (-F.round(_dot(F.col("v"), c["v"]) / (F.col("norm") * c["norm"]), TIE_DECIMALS)).alias("neg"),
                c["id"].alias("id"),
            ),
        ).alias("s"),
    )
    best = scored.select("ano", region, F.slice(F.array_sort("s"), 1, k).alias("top"))
    return best.select("ano", region, F.posexplode("top").alias("pos", "p")).select(
        "ano",
        F.col(region).alias("id_microrregiao"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("p.id").alias("id_par"),
        (-F.col("p.neg")).alias("similaridade"),
    )
