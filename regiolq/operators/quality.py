"""Data-quality checks: keys, referential integrity, join loss, quarantine
and code-format profiling.

Key checks run on the small dimensions. Row-level checks (loss audit,
quarantine, profile) are single passes over the raw rows with broadcast
lookups and map-side partial aggregation, so they scale with the scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolq.functions.codes import CLASS_SENTINEL, round_half_away
from regiolq.operators.dimensions import Geography
from regiolq.operators.enrich import judged_cells
from regiolq.operators.quotient import REGION_LEVELS
from regiolq.sizing import bounded_broadcast

log = logging.getLogger(__name__)

# Most parent keys a lookup may hold and still be broadcast.
MAX_KEYS = 2_000_000


def primary_key_check(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Null or repeated keys: tabela, chave, ocorrencias.

    ``tables`` maps a table name to (table, key column).
    """
    out = None
    for name, (df, key) in tables.items():
        part = (
            df.groupBy(F.col(key).cast("string").alias("chave"))
            .agg(F.count(F.lit(1)).alias("ocorrencias"))
            .where(F.col("chave").isNull() | (F.col("ocorrencias") > 1))
            .select(F.lit(name).alias("tabela"), "chave", "ocorrencias")
        )
        out = part if out is None else out.unionByName(part)
    return out


def dimension_keys(geo: Geography, industry: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    """The five dimensions with their keys, parents first."""
    return {
        "dim_uf": (geo.uf, "id_uf"),
        "dim_mesorregiao": (geo.mesorregiao, "id_mesorregiao"),
        "dim_microrregiao": (geo.microrregiao, "id_microrregiao"),
        "dim_municipio": (geo.municipio, "id_municipio"),
        "dim_cnae": (industry, "classe"),
    }


def orphans(child: DataFrame, name: str, own_key: Column, parent_key: str, parent: DataFrame,
            parent_col: str) -> DataFrame:
    """Child rows whose non-null parent key has no parent row."""
    p = bounded_broadcast(parent.select(F.col(parent_col).alias(parent_key)).distinct(), MAX_KEYS, name)
    return (
        child.where(F.col(parent_key).isNotNull())
        .join(p, parent_key, "left_anti")
        .select(F.lit(name).alias("tabela"), own_key.alias("chave"), F.col(parent_key).alias("pai"))
    )


def foreign_key_check(geo: Geography, facts: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Orphan rows of the geographic links and of the facts' region ids:
    tabela, chave, pai."""
    out = (
        orphans(geo.mesorregiao, "dim_mesorregiao", F.col("id_mesorregiao"), "id_uf", geo.uf, "id_uf")
        .unionByName(orphans(geo.microrregiao, "dim_microrregiao", F.col("id_microrregiao"), "id_mesorregiao",
                             geo.mesorregiao, "id_mesorregiao"))
        .unionByName(orphans(geo.municipio, "dim_municipio", F.col("id_municipio"), "id_microrregiao",
                             geo.microrregiao, "id_microrregiao"))
    )
    parents = {"muni": geo.municipio, "micro": geo.microrregiao, "meso": geo.mesorregiao}
    for (geo_level, sector_level), fact in facts.items():
        region = REGION_LEVELS[geo_level]
        key = F.concat_ws("|", F.col("ano").cast("string"), F.col(region), F.col(sector_level).cast("string"))
        name = f"fact_{sector_level[:3]}_{geo_level}"
        out = out.unionByName(orphans(fact, name, key, region, parents[geo_level], region))
    return out


def join_loss_audit(conformed: DataFrame, municipality_keys: DataFrame, industry_keys: DataFrame) -> DataFrame:
    """Per year: rows_in, rows_kept, rows_lost and lost_pct (2 decimals)."""
    return yearly_losses(judged_cells(conformed, municipality_keys, industry_keys))


def yearly_losses(cells: DataFrame) -> DataFrame:
    """The same from ``judged_cells``."""
    r = cells.groupBy("ano").agg(
        F.sum("n").alias("rows_in"), F.coalesce(F.sum(F.when(F.col("completa"), F.col("n"))), F.lit(0)).alias("rows_kept")
    )
    return r.select(
        F.col("ano").cast("int").alias("ano"),
        "rows_in",
        "rows_kept",
        (F.col("rows_in") - F.col("rows_kept")).alias("rows_lost"),
        round_half_away(100.0 * (F.col("rows_in") - F.col("rows_kept")) / F.col("rows_in"), 2).alias("lost_pct"),
    )


def warn_losses(audit: DataFrame) -> list[str]:
    """Log a warning for every year that lost rows; returns the messages.

    Reads the audit, which has one row per year."""
    msgs = []
    for r in audit.where(F.col("rows_lost") > 0).orderBy("ano").collect():
        msg = f"year {r['ano']}: {r['rows_lost']} of {r['rows_in']} rows ({r['lost_pct']}%) lost in dimension joins"
        log.warning(msg)
        msgs.append(msg)
    return msgs


def rejected_rows(
    raw_conformed: DataFrame, municipio: DataFrame, municipality_keys: DataFrame, industry_keys: DataFrame
) -> DataFrame:
    """Every counted raw row that does not reach the facts, with the first
    reason it fails: file_name, ano, municipio_bruto, classe_bruta, motivo.

    ``raw_conformed`` carries file_name, ano, id_municipio, classe (conformed,
    sentinel rows kept), municipio_bruto, classe_bruta and ``sentinela``.
    """
    known = bounded_broadcast(
        municipio.select("id_municipio", F.lit(True).alias("_known")).distinct(), MAX_KEYS, "municipalities"
    )
    chained = municipality_keys.select("id_municipio", F.lit(True).alias("_chain"))
    classes = industry_keys.select("classe", F.lit(True).alias("_cls"))
    j = raw_conformed.join(known, "id_municipio", "left").join(chained, "id_municipio", "left").join(
        classes, "classe", "left"
    )
    reason = (
        F.when(F.col("sentinela"), "sentinel")
        .when(F.col("id_municipio").isNull(), "municipio_nulo")
        .when(F.col("_known").isNull(), "municipio_desconhecido")
        .when(F.col("_chain").isNull(), "hierarquia_quebrada")
        .when(F.col("classe").isNull(), "classe_nula")
        .when(F.col("_cls").isNull(), "classe_desconhecida")
    )
    return (
        j.withColumn("motivo", reason)
        .where(F.col("motivo").isNotNull())
        .select("file_name", "ano", "municipio_bruto", "classe_bruta", "motivo")
    )


def code_form(c: Column) -> Column:
    """The first matching form of a raw code text."""
    return (
        F.when(c.isNull(), "nulo")
        .when(c == F.lit(CLASS_SENTINEL), "sentinela")
        .when(c != F.trim(c), "espacos")
        .when(c.endswith(".0"), "sufixo_decimal")
        .when(c.rlike("^[0-9]+$"), F.concat(F.lit("digitos_"), F.length(c).cast("string")))
        .otherwise("outro")
    )


def raw_code_profile(rows: DataFrame) -> DataFrame:
    """Rows per (file_name, campo, forma) for the raw class and municipality
    texts (``rows``: file_name, municipio_bruto, classe_bruta)."""
    forms = F.array(
        F.struct(F.lit("classe").alias("campo"), code_form(F.col("classe_bruta")).alias("forma")),
        F.struct(F.lit("municipio").alias("campo"), code_form(F.col("municipio_bruto")).alias("forma")),
    )
    return (
        rows.select("file_name", F.inline(forms))
        .groupBy("file_name", "campo", "forma")
        .agg(F.count(F.lit(1)).alias("linhas"))
    )


# Equivalent DuckDB SQL for the checks.
def _sql(select: str, extra: str = "") -> str:
    from regiolq.operators.conform import ANNOTATED_CTE
    from regiolq.operators.enrich import with_enriched

    ctes = ANNOTATED_CTE.strip() + ("," + extra if extra else "")
    return with_enriched("", extra_ctes=ctes) + select


PRIMARY_KEY_CHECK_SQL = _sql(
    """SELECT 'dim_uf' AS tabela, id_uf AS chave, count(*) AS ocorrencias FROM dim_uf
   GROUP BY id_uf HAVING id_uf IS NULL OR count(*) > 1
UNION ALL SELECT 'dim_mesorregiao', id_mesorregiao, count(*) FROM dim_mesorregiao
   GROUP BY id_mesorregiao HAVING id_mesorregiao IS NULL OR count(*) > 1
UNION ALL SELECT 'dim_microrregiao', id_microrregiao, count(*) FROM dim_microrregiao
   GROUP BY id_microrregiao HAVING id_microrregiao IS NULL OR count(*) > 1
UNION ALL SELECT 'dim_municipio', id_municipio, count(*) FROM dim_municipio
   GROUP BY id_municipio HAVING id_municipio IS NULL OR count(*) > 1
UNION ALL SELECT 'dim_cnae', classe, count(*) FROM dim_cnae GROUP BY classe HAVING classe IS NULL OR count(*) > 1"""
)


def _fk_facts() -> str:
    from regiolq.operators.quotient import GRAINS, REGION_LEVELS, fact_select

    dims = {"muni": "dim_municipio", "micro": "dim_microrregiao", "meso": "dim_mesorregiao"}
    parts = []
    for g, s in GRAINS:
        r = REGION_LEVELS[g]
        parts.append(
            f"SELECT 'fact_{s[:3]}_{g}' AS tabela, concat_ws('|', CAST(ano AS VARCHAR), {r}, CAST({s} AS VARCHAR)) "
            f"AS chave, {r} AS pai FROM ({fact_select(g, s)}) f "
            f"WHERE {r} IS NOT NULL AND {r} NOT IN (SELECT {r} FROM {dims[g]} WHERE {r} IS NOT NULL)"
        )
    return "\nUNION ALL\n".join(parts)


FOREIGN_KEY_CHECK_SQL = _sql(
    """SELECT 'dim_mesorregiao' AS tabela, id_mesorregiao AS chave, id_uf AS pai FROM dim_mesorregiao
   WHERE id_uf IS NOT NULL AND id_uf NOT IN (SELECT id_uf FROM dim_uf WHERE id_uf IS NOT NULL)
UNION ALL SELECT 'dim_microrregiao', id_microrregiao, id_mesorregiao FROM dim_microrregiao
   WHERE id_mesorregiao IS NOT NULL
     AND id_mesorregiao NOT IN (SELECT id_mesorregiao FROM dim_mesorregiao WHERE id_mesorregiao IS NOT NULL)
UNION ALL SELECT 'dim_municipio', id_municipio, id_microrregiao FROM dim_municipio
   WHERE id_microrregiao IS NOT NULL
     AND id_microrregiao NOT IN (SELECT id_microrregiao FROM dim_microrregiao WHERE id_microrregiao IS NOT NULL)
UNION ALL
"""
    + _fk_facts()
)

JOIN_LOSS_AUDIT_SQL = _sql(
    """SELECT ano, rows_in, rows_kept, rows_in - rows_kept AS rows_lost,
       round(100.0 * (rows_in - rows_kept) / rows_in, 2) AS lost_pct
FROM (
    SELECT c.ano, count(*) AS rows_in, count(*) FILTER (WHERE m.ok AND d.ok) AS rows_kept
    FROM conformed c
    LEFT JOIN (SELECT id_municipio, true AS ok FROM chain_muni) m USING (id_municipio)
    LEFT JOIN (SELECT classe, true AS ok FROM dim_cnae) d USING (classe)
    GROUP BY c.ano
)"""
)

REJECTED_ROWS_SQL = _sql(
    """SELECT file_name, ano, municipio_bruto, classe_bruta, motivo FROM (
    SELECT a.*, CASE
        WHEN a.sentinela THEN 'sentinel'
        WHEN a.id_municipio IS NULL THEN 'municipio_nulo'
        WHEN a.id_municipio NOT IN (SELECT id_municipio FROM dim_municipio WHERE id_municipio IS NOT NULL)
            THEN 'municipio_desconhecido'
        WHEN a.id_municipio NOT IN (SELECT id_municipio FROM chain_muni) THEN 'hierarquia_quebrada'
        WHEN a.classe IS NULL THEN 'classe_nula'
        WHEN a.classe NOT IN (SELECT classe FROM dim_cnae) THEN 'classe_desconhecida'
    END AS motivo
    FROM annotated a
) WHERE motivo IS NOT NULL"""
)


def _form_sql(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN 'nulo' WHEN {x} = '000-1' THEN 'sentinela' "
        f"WHEN {x} <> trim({x}) THEN 'espacos' WHEN ends_with({x}, '.0') THEN 'sufixo_decimal' "
        f"WHEN regexp_full_match({x}, '[0-9]+') THEN 'digitos_' || CAST(length({x}) AS VARCHAR) ELSE 'outro' END"
    )


RAW_CODE_PROFILE_SQL = _sql(
    f"""SELECT file_name, campo, forma, count(*) AS linhas FROM (
    SELECT file_name, 'classe' AS campo, {_form_sql('classe_bruta')} AS forma FROM annotated
    UNION ALL
    SELECT file_name, 'municipio', {_form_sql('municipio_bruto')} FROM annotated
) GROUP BY file_name, campo, forma"""
)
