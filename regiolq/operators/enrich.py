"""Attaching the geography and industry hierarchies to establishment rows.

Two forms:

* ``snowflake_enrich`` keeps one row per establishment (the bag the
  definitions speak of);
* ``enriched_cells`` first counts rows per (year, municipality, class) and
  then attaches the hierarchies to the counts. Every quotient and rollup is a
  sum of these counts, so this is the only step that touches every raw row.
  The count runs as a partial aggregate inside each scan task, so a
  municipality holding a large share of the rows never meets in one task.

Both use inner equi-joins against broadcast dimensions: rows with a null or
unknown key, or whose municipality's chain to a state breaks, are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENRICHED_COLUMNS = (
    "ano",
    "id_uf",
    "id_mesorregiao",
    "id_microrregiao",
    "id_municipio",
    "classe",
    "divisao",
    "secao",
)


def snowflake_enrich(conformed: DataFrame, chain: DataFrame, industry: DataFrame) -> DataFrame:
    """One row per conformed row that matches every dimension.

    ``chain``: id_municipio, id_microrregiao, id_mesorregiao, id_uf (already
    broadcast-ready); ``industry``: classe, divisao, secao.
    """
    return conformed.join(chain, "id_municipio").join(industry, "classe").select(*ENRICHED_COLUMNS)


def enriched_cells(
    conformed: DataFrame, chain: DataFrame, industry: DataFrame, weight: str | None = None
) -> DataFrame:
    """Row counts per (ano, id_municipio, classe) with the hierarchy attached.

    Columns: the enriched columns plus ``n`` (rows) and, when ``weight`` names
    a numeric column, ``w`` (its sum).
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    if weight is not None:
        aggs.append(F.sum(weight).alias("w"))
    counts = conformed.groupBy("ano", "id_municipio", "classe").agg(*aggs)
    cols = list(ENRICHED_COLUMNS) + ["n"] + (["w"] if weight is not None else [])
    return counts.join(chain, "id_municipio").join(industry, "classe").select(*cols)


def sector_cells(conformed: DataFrame, chain: DataFrame, industry: DataFrame) -> DataFrame:
    """The same with one row per division instead of class: all that the
    quotients need, and in a large table far fewer rows to shuffle."""
    counts = conformed.join(industry, "classe").groupBy("ano", "id_municipio", "divisao", "secao").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(chain, "id_municipio").select(*(c for c in ENRICHED_COLUMNS if c != "classe"), "n")


def judged_cells(conformed: DataFrame, chain: DataFrame, industry: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The same per ``by`` columns, and with the rows that miss a dimension:
    ``completa`` is false for these. One pass over the rows so gives both the
    quotients and the losses."""
    classes = industry.withColumn("_classe", F.lit(True))
    counts = conformed.join(classes, "classe", "left").groupBy(*by, "ano", "id_municipio", "divisao", "secao", "_classe").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(chain.withColumn("_regiao", F.lit(True)), "id_municipio", "left").select(
        *by, *(c for c in ENRICHED_COLUMNS if c != "classe"), "n", (F.col("_classe") & F.col("_regiao")).isNotNull().alias("completa")
    )


# Equivalent DuckDB SQL: the enriched rows. Follows the deliveries,
# conformed, geography and industry CTEs.
ENRICHED_CTE = r"""
enriched AS (
    SELECT c.ano, ch.id_uf, ch.id_mesorregiao, ch.id_microrregiao, c.id_municipio, c.classe, d.divisao, d.secao,
           c.jobs
    FROM conformed c
    JOIN chain_muni ch USING (id_municipio)
    JOIN dim_cnae d USING (classe)
)"""


def with_enriched(select: str, extra_ctes: str = "") -> str:
    """A full DuckDB query: every shared CTE (and ``extra_ctes``), then
    ``select``."""
    from regiolq.operators.conform import CONFORMED_CTE
    from regiolq.operators.deliveries import DELIVERIES_CTE
    from regiolq.operators.dimensions import GEOGRAPHY_CTE, INDUSTRY_CTE

    parts = [DELIVERIES_CTE, CONFORMED_CTE, GEOGRAPHY_CTE, INDUSTRY_CTE, ENRICHED_CTE]
    if extra_ctes:
        parts.append("\n" + extra_ctes)
    return "WITH" + ",".join(parts) + "\n" + select


SNOWFLAKE_ENRICH_SQL = with_enriched(
    "SELECT ano, id_uf, id_mesorregiao, id_microrregiao, id_municipio, classe, divisao, secao FROM enriched"
)

ESTABLISHMENT_CONFORM_SQL = with_enriched("SELECT ano, id_municipio, classe FROM conformed")

CELL_COUNTS_SQL = with_enriched(
    "SELECT ano, id_uf, id_municipio, classe, count(*) AS n FROM enriched GROUP BY ano, id_uf, id_municipio, classe"
)

# Conformed rows with the file each came from.
STREAMED_ROWS_SQL = with_enriched("SELECT file_name, ano, id_municipio, classe FROM conformed")

# Enriched rows per year and state.
YEAR_STATE_COUNTS_SQL = with_enriched("SELECT ano, id_uf, count(*) AS n FROM enriched GROUP BY ano, id_uf")
