"""Reports over the facts: growth, rollups, rankings, trends and labels.

All of them read the pre-aggregated cells or the fact tables, which are
bounded by years x regions x sectors, never the raw rows. Windows are
partitioned by region or sector (a few dozen rows each), and by year only over
the few state totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiolq.functions.codes import clean_quotient, lq_label, round_half_even
from regiolq.operators.quotient import GRAIN_KEYS
from regiolq.sizing import bounded_broadcast


def establishment_growth(cells: DataFrame) -> DataFrame:
    """Rows per municipality and year, with the previous year that has rows
    and the relative change: ano, id_municipio, n, ano_anterior, n_anterior,
    variacao."""
    c = cells.groupBy("ano", "id_municipio").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("id_municipio").orderBy("ano")
    prev_year = F.lag("ano").over(w)
    prev_n = F.lag("n").over(w)
    return c.select(
        "ano",
        "id_municipio",
        "n",
        prev_year.alias("ano_anterior"),
        prev_n.alias("n_anterior"),
        (F.try_divide(F.col("n").cast("double"), prev_n.cast("double")) - 1).alias("variacao"),
    )


def sector_rollup(cells: DataFrame) -> DataFrame:
    """Rows per year at every industry level: class, division, section and
    the total (ano, nivel, codigo, n), one grouping-sets aggregate."""
    r = (
        cells.select("ano", "classe", "divisao", F.col("secao").cast("string").alias("secao"), "n")
        .groupingSets(
            [["ano", "classe"], ["ano", "divisao"], ["ano", "secao"], ["ano"]],
            "ano",
            "classe",
            "divisao",
            "secao",
        )
        .agg(F.sum("n").alias("n"), F.grouping_id().alias("_g"))
    )
    # grouping_id bits: classe=4, divisao=2, secao=1 (set when aggregated away).
    nivel = (
        F.when(F.col("_g") == 3, "classe")
        .when(F.col("_g") == 5, "divisao")
        .when(F.col("_g") == 6, "secao")
        .otherwise("total")
    )
    codigo = F.coalesce("classe", "divisao", "secao")
    return r.select(
        F.col("ano").cast("int").alias("ano"),
        nivel.alias("nivel"),
        F.when(F.col("_g") == 7, F.lit(None).cast("string")).otherwise(codigo).alias("codigo"),
        "n",
    )


def lq_section_matrix(fact_sec_muni: DataFrame, industry: DataFrame) -> DataFrame:
    """One row per (ano, id_municipio) with ``indices``: a map from every
    section number of the industry dimension to the national quotient, 0.0
    where the cell has no row.

    The section numbers (a few dozen, bounded by the industry dimension) are
    read once and written into the plan as a literal array, so no
    municipality x section product is formed.
    """
    numbers = sorted(r[0] for r in industry.select(F.col("secao").cast("int")).distinct().collect())
    secoes = F.array(*[F.lit(n) for n in numbers]) if numbers else F.array().cast("array<int>")
    present = fact_sec_muni.groupBy("ano", "id_municipio").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("secao").cast("int"), "indice_muni_nac"))).alias("m")
    )
    filled = F.map_from_arrays(secoes, F.transform(secoes, lambda s: F.coalesce(F.col("m")[s], F.lit(0.0))))
    return present.select("ano", "id_municipio", filled.alias("indices"))


def top_specializations(fact_sec_muni: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sections with the highest national quotient per
    municipality and year (ties by section): ano, id_municipio, rank, secao,
    indice_muni_nac, indice_muni_est."""
    w = Window.partitionBy("ano", "id_municipio").orderBy(F.desc("indice_muni_nac"), F.asc("secao"))
    return (
        fact_sec_muni.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("ano", "id_municipio", F.col("rank").cast("int"), "secao", "indice_muni_nac", "indice_muni_est")
    )


def specialization_trend(fact_div_muni: DataFrame) -> DataFrame:
    """Change of each municipality-division national quotient from the
    previous calendar year: ano, id_municipio, divisao, lq, lq_anterior, delta."""
    cur = fact_div_muni.select("ano", "id_municipio", "divisao", F.col("indice_muni_nac").alias("lq"))
    prev = fact_div_muni.select(
        (F.col("ano") + 1).alias("ano"), "id_municipio", "divisao", F.col("indice_muni_nac").alias("lq_anterior")
    )
    return cur.join(prev, ["ano", "id_municipio", "divisao"]).select(
        "ano",
        "id_municipio",
        "divisao",
        "lq",
        "lq_anterior",
        round_half_even(F.col("lq") - F.col("lq_anterior")).alias("delta"),
    )


def lq_trend_by_state(cells: DataFrame) -> DataFrame:
    """Change of each state's national section quotient from the previous
    calendar year: ano, id_uf, secao, lq, lq_anterior, delta."""
    n = cells.groupBy("ano", "id_uf", "secao").agg(F.sum("n").alias("n"))
    # At most years x states x sections rows from here on.
    total = lambda *keys: F.sum("n").over(Window.partitionBy(*keys))
    lq = clean_quotient(F.col("n") / total("ano", "id_uf"), total("ano", "secao") / total("ano"))
    now = n.select("ano", "id_uf", "secao", lq.alias("lq"))
    before = now.select((F.col("ano") + 1).alias("ano"), "id_uf", "secao", F.col("lq").alias("lq_anterior"))
    delta = round_half_even(F.col("lq") - F.col("lq_anterior")).alias("delta")
    return now.join(before, ["ano", "id_uf", "secao"]).select("ano", "id_uf", "secao", "lq", "lq_anterior", delta)


def emerging_specializations(fact_div_muni: DataFrame) -> DataFrame:
    """Pairs specialized (national quotient > 1) in a year and not in the
    year before, for years after the first year of the facts:
    ano, id_municipio, divisao, lq."""
    spec = fact_div_muni.where(F.col("indice_muni_nac") > 1)
    before = spec.select((F.col("ano") + 1).alias("ano"), "id_municipio", "divisao")
    first_year = fact_div_muni.agg(F.min("ano")).collect()[0][0]
    return (
        spec.where(F.col("ano") > F.lit(first_year))
        .join(before, ["ano", "id_municipio", "divisao"], "left_anti")
        .select("ano", "id_municipio", "divisao", F.col("indice_muni_nac").alias("lq"))
    )


def persistent_specializations(fact_sec_muni: DataFrame) -> DataFrame:
    """Municipality-section pairs specialized nationally in every year the
    municipality has any fact row: id_municipio, secao, anos, lq_minimo, lq_medio."""
    years = fact_sec_muni.groupBy("id_municipio").agg(F.countDistinct("ano").alias("anos"))
    # Quotients are whole thousandths, so their sum is taken exactly as an
    # integer: the mean does not depend on the order rows are added in.
    thousandths = F.rint(F.col("indice_muni_nac") * 1000).cast("long")
    pairs = fact_sec_muni.groupBy("id_municipio", "secao").agg(
        F.count(F.lit(1)).alias("_k"),
        F.min("indice_muni_nac").alias("lq_minimo"),
        F.sum(thousandths).alias("_sum"),
    ).withColumn("lq_medio", F.col("_sum").cast("double") / (F.col("_k") * F.lit(1000.0)))
    return (
        pairs.join(years, "id_municipio")
        .where((F.col("_k") == F.col("anos")) & (F.col("lq_minimo") > 1))
        .select("id_municipio", "secao", F.col("anos").cast("int"), "lq_minimo", "lq_medio")
    )


def sector_specialized_regions(fact_div_muni: DataFrame, cells: DataFrame) -> DataFrame:
    """Per division and year: municipalities specialized in it (national
    quotient > 1), the division's rows, the rows in those municipalities
    and their share: ano, divisao, municipios, n, n_especializados, share."""
    counts = cells.groupBy("ano", "id_municipio", F.col("divisao").try_cast("int").alias("divisao")).agg(
        F.sum("n").alias("n")
    )
    j = counts.join(fact_div_muni.select("ano", "id_municipio", "divisao", "indice_muni_nac"),
                    ["ano", "id_municipio", "divisao"], "left")
    spec = F.col("indice_muni_nac") > 1
    r = j.groupBy("ano", "divisao").agg(
        F.count(F.when(spec, 1)).alias("municipios"),
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(spec, F.col("n"))), F.lit(0)).alias("n_especializados"),
    )
    return r.select(
        F.col("ano").cast("int").alias("ano"),
        "divisao",
        "municipios",
        "n",
        "n_especializados",
        F.try_divide(F.col("n_especializados").cast("double"), F.col("n").cast("double")).alias("share"),
    )


def diversity_ubiquity(fact_div_muni: DataFrame) -> DataFrame:
    """Per year: each municipality's number of specialized divisions and each
    division's number of specialized municipalities (quotient >= 1):
    ano, tipo, codigo, valor."""
    spec = F.when(F.col("indice_muni_nac") >= 1, 1).otherwise(0)
    f = fact_div_muni.withColumn("_s", spec)
    div = f.groupBy("ano", "id_municipio").agg(F.sum("_s").cast("long").alias("valor")).select(
        "ano", F.lit("municipio").alias("tipo"), F.col("id_municipio").alias("codigo"), "valor"
    )
    ubi = f.groupBy("ano", "divisao").agg(F.sum("_s").cast("long").alias("valor")).select(
        "ano", F.lit("divisao").alias("tipo"), F.col("divisao").cast("string").alias("codigo"), "valor"
    )
    return div.unionByName(ubi)


def lq_classification(all_lq: DataFrame) -> DataFrame:
    """Every quotient of the six grains labelled specialized, average or low."""
    return all_lq.select(
        *GRAIN_KEYS, lq_label("indice_nac").alias("classe_nac"), lq_label("indice_est").alias("classe_est")
    )


def surrogate_ids(all_lq: DataFrame) -> DataFrame:
    """A deterministic sequential id per row of each grain, ordered by year,
    region id (binary text order) and sector.

    Rows are numbered within (grain, year) partitions, then shifted by the
    row counts of the earlier years of the grain (a small aggregate), so no
    window ever spans a whole grain.
    """
    part = ["nivel_geo", "nivel_setor", "ano"]
    within = F.row_number().over(Window.partitionBy(*part).orderBy("id_regiao", "setor"))
    per_year = all_lq.groupBy(*part).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = per_year.select(
        *part,
        (
            F.sum("_rows").over(
                Window.partitionBy("nivel_geo", "nivel_setor")
                .orderBy("ano")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_offset"),
    )
    return (
        all_lq.withColumn("_i", within)
        .join(bounded_broadcast(offsets.persist(), 1_000_000, "year offsets"), part)
        .select(*GRAIN_KEYS, (F.coalesce("_offset", F.lit(0)) + F.col("_i")).cast("long").alias("id"))
    )


def consistency_check(quotients: DataFrame) -> DataFrame:
    """Per grain and year, before rounding: the largest deviation of a
    region's shares from summing to 1, and of a sector's size-weighted mean
    national quotient from 1 (absent cells count 0).

    ``quotients`` carries w_rs, w_r and the benchmark sums per cell.
    """
    share = F.col("w_rs").cast("double") / F.col("w_r").cast("double")
    nac = share / (F.col("w_s").cast("double") / F.col("w_all").cast("double"))
    q = quotients.withColumn("_share", share).withColumn("_nac", nac)
    part = ["nivel_geo", "nivel_setor", "ano"]
    by_region = q.groupBy(*part, "id_regiao").agg(F.abs(F.sum("_share") - 1).alias("_d"))
    by_sector = q.groupBy(*part, "setor").agg(
        F.abs(F.sum(F.col("w_r").cast("double") * F.col("_nac") / F.col("w_all").cast("double")) - 1).alias("_d")
    )
    cells = q.groupBy(*part).agg(F.count(F.lit(1)).alias("celulas"))
    return (
        cells.join(by_region.groupBy(*part).agg(F.max("_d").alias("max_desvio_share")), part)
        .join(by_sector.groupBy(*part).agg(F.max("_d").alias("max_desvio_media")), part)
        .select(*part, "celulas", "max_desvio_share", "max_desvio_media")
    )


def fact_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells of two quotient tables (``all_levels`` form) that differ or
    exist on one side only: keys, nac_antigo, est_antigo, nac_novo, est_novo."""
    o = old.select(*GRAIN_KEYS, F.col("indice_nac").alias("nac_antigo"), F.col("indice_est").alias("est_antigo"))
    n = new.select(*GRAIN_KEYS, F.col("indice_nac").alias("nac_novo"), F.col("indice_est").alias("est_novo"))
    same = F.col("nac_antigo").eqNullSafe(F.col("nac_novo")) & F.col("est_antigo").eqNullSafe(F.col("est_novo"))
    return o.join(n, GRAIN_KEYS, "full").where(~same).select(
        *GRAIN_KEYS, "nac_antigo", "est_antigo", "nac_novo", "est_novo"
    )


# Equivalent DuckDB SQL for the reports, over the enriched rows and
# the fact statements of the quotient module.
def _facts_prefix() -> str:
    from regiolq.operators.quotient import fact_select

    return (
        f"fsm AS ({fact_select('muni', 'secao')}),\n"
        f"fdm AS ({fact_select('muni', 'divisao')})"
    )


def _with_facts(select: str) -> str:
    from regiolq.operators.enrich import with_enriched

    return with_enriched("", extra_ctes=_facts_prefix()) + select


ESTABLISHMENT_GROWTH_SQL = _with_facts(
    """SELECT ano, id_municipio, n,
       lag(ano) OVER w AS ano_anterior, lag(n) OVER w AS n_anterior,
       CAST(n AS DOUBLE) / lag(n) OVER w - 1 AS variacao
FROM (SELECT ano, id_municipio, count(*) AS n FROM enriched GROUP BY ano, id_municipio)
WINDOW w AS (PARTITION BY id_municipio ORDER BY ano)"""
)

SECTOR_ROLLUP_SQL = _with_facts(
    """SELECT ano, 'classe' AS nivel, classe AS codigo, count(*) AS n FROM enriched GROUP BY ano, classe
UNION ALL SELECT ano, 'divisao', divisao, count(*) FROM enriched GROUP BY ano, divisao
UNION ALL SELECT ano, 'secao', CAST(secao AS VARCHAR), count(*) FROM enriched GROUP BY ano, secao
UNION ALL SELECT ano, 'total', NULL, count(*) FROM enriched GROUP BY ano"""
)

TOP_SPECIALIZATIONS_SQL = _with_facts(
    """SELECT ano, id_municipio, CAST(rank AS INTEGER) AS rank, secao, indice_muni_nac, indice_muni_est
FROM (SELECT *, row_number() OVER (PARTITION BY ano, id_municipio ORDER BY indice_muni_nac DESC, secao) AS rank
      FROM fsm)
WHERE rank <= 5"""
)

SPECIALIZATION_TREND_SQL = _with_facts(
    """SELECT c.ano, c.id_municipio, c.divisao, c.indice_muni_nac AS lq, p.indice_muni_nac AS lq_anterior,
       round_even((c.indice_muni_nac - p.indice_muni_nac) * 1000, 0) / 1000 AS delta
FROM fdm c JOIN fdm p ON p.ano = c.ano - 1 AND p.id_municipio = c.id_municipio AND p.divisao = c.divisao"""
)

EMERGING_SPECIALIZATIONS_SQL = _with_facts(
    """SELECT c.ano, c.id_municipio, c.divisao, c.indice_muni_nac AS lq
FROM fdm c
WHERE c.indice_muni_nac > 1 AND c.ano > (SELECT min(ano) FROM fdm)
  AND NOT EXISTS (SELECT 1 FROM fdm p WHERE p.ano = c.ano - 1 AND p.id_municipio = c.id_municipio
                  AND p.divisao = c.divisao AND p.indice_muni_nac > 1)"""
)

PERSISTENT_SPECIALIZATIONS_SQL = _with_facts(
    """SELECT f.id_municipio, f.secao, CAST(y.anos AS INTEGER) AS anos, min(f.indice_muni_nac) AS lq_minimo,
       CAST(sum(CAST(round_even(f.indice_muni_nac * 1000, 0) AS BIGINT)) AS DOUBLE) / (count(*) * 1000.0)
           AS lq_medio
FROM fsm f JOIN (SELECT id_municipio, count(DISTINCT ano) AS anos FROM fsm GROUP BY id_municipio) y
  USING (id_municipio)
GROUP BY f.id_municipio, f.secao, y.anos
HAVING count(*) = y.anos AND min(f.indice_muni_nac) > 1"""
)

SECTOR_SPECIALIZED_REGIONS_SQL = _with_facts(
    """SELECT c.ano, c.divisao,
       count(*) FILTER (WHERE f.indice_muni_nac > 1) AS municipios,
       sum(c.n) AS n,
       coalesce(sum(c.n) FILTER (WHERE f.indice_muni_nac > 1), 0) AS n_especializados,
       CAST(coalesce(sum(c.n) FILTER (WHERE f.indice_muni_nac > 1), 0) AS DOUBLE) / sum(c.n) AS share
FROM (SELECT ano, id_municipio, TRY_CAST(divisao AS INTEGER) AS divisao, count(*) AS n
      FROM enriched GROUP BY ALL) c
LEFT JOIN fdm f USING (ano, id_municipio, divisao)
GROUP BY c.ano, c.divisao"""
)

DIVERSITY_UBIQUITY_SQL = _with_facts(
    """SELECT ano, 'municipio' AS tipo, id_municipio AS codigo,
       CAST(count(*) FILTER (WHERE indice_muni_nac >= 1) AS BIGINT) AS valor
FROM fdm GROUP BY ano, id_municipio
UNION ALL
SELECT ano, 'divisao', CAST(divisao AS VARCHAR), CAST(count(*) FILTER (WHERE indice_muni_nac >= 1) AS BIGINT)
FROM fdm GROUP BY ano, divisao"""
)


def _all_levels_prefix(select: str) -> str:
    from regiolq.operators.enrich import with_enriched
    from regiolq.operators.quotient import all_levels_select

    return with_enriched("", extra_ctes=f"lq AS ({all_levels_select()})") + select


LQ_CLASSIFICATION_SQL = _all_levels_prefix(
    """SELECT nivel_geo, nivel_setor, ano, id_regiao, setor,
       CASE WHEN indice_nac > 1 THEN 'especializada' WHEN indice_nac = 1 THEN 'media' ELSE 'baixa' END AS classe_nac,
       CASE WHEN indice_est > 1 THEN 'especializada' WHEN indice_est = 1 THEN 'media' ELSE 'baixa' END AS classe_est
FROM lq"""
)

SURROGATE_IDS_SQL = _all_levels_prefix(
    """SELECT nivel_geo, nivel_setor, ano, id_regiao, setor,
       row_number() OVER (PARTITION BY nivel_geo, nivel_setor ORDER BY ano, id_regiao, setor) AS id
FROM lq"""
)


def sector_concentration(cells: DataFrame) -> DataFrame:
    """How concentrated and how unusual each municipality's economy is, per
    year: ano, id_municipio, n, secoes, hhi, krugman.

    ``hhi`` is the Herfindahl index of its section shares (1 when one
    section holds every establishment). ``krugman`` is the dissimilarity
    sum_s |share(r, s) - share(s)| from the national section mix (0 for the
    national mix, at most 2). Sections absent from the municipality add
    their national share; that is folded into
    1 + sum over present sections of (|share(r,s) - share(s)| - share(s)),
    so no municipality x section product is formed.
    """
    r = cells.groupBy("ano", "id_municipio", "secao").agg(F.sum("n").alias("n_rs"))
    r = r.withColumn("n_r", F.sum("n_rs").over(Window.partitionBy("ano", "id_municipio")))
    nat = cells.groupBy("ano", "secao").agg(F.sum("n").alias("n_s"))
    nat = nat.withColumn("n_all", F.sum("n_s").over(Window.partitionBy("ano")))
    j = r.join(nat, ["ano", "secao"])
    sh_r = F.col("n_rs") / F.col("n_r")
    sh_s = F.col("n_s") / F.col("n_all")
    return j.groupBy("ano", "id_municipio").agg(
        F.first("n_r").alias("n"),
        F.count(F.lit(1)).alias("secoes"),
        F.sum(sh_r * sh_r).alias("hhi"),
        (F.lit(1.0) + F.sum(F.abs(sh_r - sh_s) - sh_s)).alias("krugman"),
    )


def _redelivery_sql() -> str:
    from regiolq.operators.enrich import with_enriched
    from regiolq.operators.quotient import all_levels_select

    new = with_enriched(all_levels_select())
    # The same chain with the earliest delivery of every file counted instead.
    old = new.replace(
        "delivered_at = max(delivered_at) OVER (PARTITION BY file_name)",
        "delivered_at = min(delivered_at) OVER (PARTITION BY file_name)",
    )
    keys = "nivel_geo, nivel_setor, ano, id_regiao, setor"
    return f"""SELECT {keys}, o.indice_nac AS nac_antigo, o.indice_est AS est_antigo,
       n.indice_nac AS nac_novo, n.indice_est AS est_novo
FROM ({old}) o FULL OUTER JOIN ({new}) n USING ({keys})
WHERE NOT (o.indice_nac IS NOT DISTINCT FROM n.indice_nac AND o.indice_est IS NOT DISTINCT FROM n.indice_est)"""


REDELIVERY_IMPACT_SQL = _redelivery_sql()
