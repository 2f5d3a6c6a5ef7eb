"""Labelled serving tables of the six facts.

Each fact row gets the ids and names of its region and every ancestor up to
the state, and the labels of its sector. The region chain and the sector
label lookup are bounded by the dimensions, so both are broadcast and the
fact rows are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolq.operators.dimensions import Geography, region_chain
from regiolq.sizing import bounded_broadcast

# Geographic columns of each level's serving table, finest first.
GEO_COLUMNS = {
    "muni": ["municipio", "id_municipio", "microrregiao", "id_microrregiao", "mesorregiao", "id_mesorregiao", "uf",
             "id_uf"],
    "micro": ["microrregiao", "id_microrregiao", "mesorregiao", "id_mesorregiao", "uf", "id_uf"],
    "meso": ["mesorregiao", "id_mesorregiao", "uf", "id_uf"],
}

SECTOR_COLUMNS = {
    "secao": ["secao", "descricao_secao"],
    "divisao": ["divisao", "descricao_divisao", "secao", "descricao_secao"],
}

# Serving table name of each grain.
VIEW_TABLES = {(g, s): f"fact_{s[:3]}_{g}_mv" for g in GEO_COLUMNS for s in SECTOR_COLUMNS}

MAX_LOOKUP_ROWS = 2_000_000


def sector_labels(industry: DataFrame, sector_level: str) -> DataFrame:
    """Distinct label rows of a sector level, keyed by the fact's sector
    number as decimal text (``_key``)."""
    if sector_level == "secao":
        lab = industry.select(F.col("secao").cast("string").alias("secao"), "descricao_secao").distinct()
        return lab.withColumn("_key", F.col("secao"))
    lab = industry.select(
        "divisao", "descricao_divisao", F.col("secao").cast("string").alias("secao"), "descricao_secao"
    ).distinct()
    return lab.withColumn("_key", F.col("divisao"))


def serving_view(
    fact: DataFrame, geo: Geography, industry: DataFrame, geo_level: str, sector_level: str
) -> DataFrame:
    """The serving table of one fact (fact columns as written by
    ``quotient.fact``)."""
    chain = bounded_broadcast(region_chain(geo, geo_level), MAX_LOOKUP_ROWS, f"{geo_level} chain")
    labels = bounded_broadcast(sector_labels(industry, sector_level), MAX_LOOKUP_ROWS, "sector labels")
    return label_fact(fact, chain, labels, geo_level, sector_level)


def label_fact(fact: DataFrame, chain: DataFrame, labels: DataFrame, geo_level: str, sector_level: str) -> DataFrame:
    """Join a fact with its (already checked, broadcast) region chain and
    sector labels."""
    region = GEO_COLUMNS[geo_level][1]
    nac, est = f"indice_{geo_level}_nac", f"indice_{geo_level}_est"
    f = fact.select(
        "ano", region, F.col(sector_level).cast("string").alias("_key"), nac, est
    )
    out = f.join(chain, region).join(labels, "_key")
    return out.select("ano", *GEO_COLUMNS[geo_level], *SECTOR_COLUMNS[sector_level], nac, est)


# Equivalent DuckDB SQL for the serving tables.
def view_sql(geo_level: str, sector_level: str) -> str:
    from regiolq.operators.enrich import with_enriched
    from regiolq.operators.quotient import REGION_LEVELS, fact_select

    region = REGION_LEVELS[geo_level]
    if sector_level == "secao":
        labels = "SELECT DISTINCT CAST(secao AS VARCHAR) AS secao, descricao_secao, CAST(secao AS VARCHAR) AS k FROM dim_cnae"
    else:
        labels = (
            "SELECT DISTINCT divisao, descricao_divisao, CAST(secao AS VARCHAR) AS secao, descricao_secao, "
            "divisao AS k FROM dim_cnae"
        )
    cols = ", ".join(f"c.{c}" if c != region else f"f.{c}" for c in GEO_COLUMNS[geo_level])
    sec = ", ".join(f"l.{c}" for c in SECTOR_COLUMNS[sector_level])
    return with_enriched(
        f"""SELECT f.ano, {cols}, {sec}, f.indice_{geo_level}_nac, f.indice_{geo_level}_est
FROM ({fact_select(geo_level, sector_level)}) f
JOIN chain_{geo_level} c ON c.{region} = f.{region}
JOIN ({labels}) l ON l.k = CAST(f.{sector_level} AS VARCHAR)"""
    )


VIEW_SECTION_MUNICIPALITY_SQL = view_sql("muni", "secao")
VIEW_DIVISION_MUNICIPALITY_SQL = view_sql("muni", "divisao")
VIEW_SECTION_MICROREGION_SQL = view_sql("micro", "secao")
VIEW_DIVISION_MICROREGION_SQL = view_sql("micro", "divisao")
VIEW_SECTION_MESOREGION_SQL = view_sql("meso", "secao")
VIEW_DIVISION_MESOREGION_SQL = view_sql("meso", "divisao")
