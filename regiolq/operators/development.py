"""Reports for regional development policy: where growth comes from, which
industries gather in few regions, and which ones a region could take up next.

All of them read counts per (year, municipality, class), never raw rows, and
every group that is gathered is bounded by the regions and divisions of a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiolq.operators.enrich import with_enriched
from regiolq.operators.quotient import REGION_LEVELS, fact_select, sector_number

# Division codes have two digits.
DIVISION_CODES = 100


def _by_level(cells: DataFrame, sector: str, *measures: str) -> DataFrame:
    """The cells once per geographic level: nivel_geo, ano, id_regiao, the
    sector's number and the measures."""
    levels = F.array(*(F.struct(F.lit(g).alias("nivel_geo"), F.col(c).alias("id_regiao")) for g, c in REGION_LEVELS.items()))
    return cells.select("ano", sector_number(sector).cast("int").alias(sector), *measures, F.inline(levels))


def growth_decomposition(cells: DataFrame) -> DataFrame:
    """The yearly change of every region's rows per section in three parts:
    what national growth alone would give, what the section's growth adds to
    it, and what is left to the region."""
    now = _by_level(cells, "secao", "n")
    # Every count is the present one of its year and the earlier one of the next.
    both = F.array(
        F.struct("ano", F.lit(0).cast("long").alias("n_anterior"), "n"),
        F.struct((F.col("ano") + 1).alias("ano"), F.col("n").alias("n_anterior"), F.lit(0).cast("long").alias("n")),
    )
    keys = ["nivel_geo", "ano", "id_regiao", "secao"]
    region = now.select("nivel_geo", "id_regiao", "secao", F.inline(both)).groupBy(*keys).agg(F.sum("n_anterior").alias("n_anterior"), F.sum("n").alias("n"))
    year, section = Window.partitionBy("nivel_geo", "ano"), Window.partitionBy("nivel_geo", "ano", "secao")
    totals = {"n0": F.sum("n_anterior").over(year), "n1": F.sum("n").over(year), "s0": F.sum("n_anterior").over(section), "s1": F.sum("n").over(section)}
    before = F.col("n_anterior").cast("double")
    national, sector = F.col("n1") / F.col("n0"), F.try_divide(F.col("s1"), F.col("s0"))
    effects = {"efeito_nacional": before * (national - 1), "efeito_setorial": before * (sector - national), "efeito_regional": F.col("n") - before * sector}
    new = {"efeito_regional": F.col("n").cast("double")}
    return region.withColumns(totals).where("n0 > 0 AND n1 > 0").select(
        *keys, "n_anterior", "n",
        *(F.round(F.when(before == 0, new.get(c, F.lit(0.0))).otherwise(e), 6).alias(c) for c, e in effects.items()),
    )


def job_cells(conformed: DataFrame, municipality_keys: DataFrame, industry_keys: DataFrame) -> DataFrame:
    """Per (year, municipality, class) the establishments with jobs, their
    jobs, and the sum of each establishment's squared jobs."""
    jobs = F.col("empregos")
    counts = conformed.where(jobs > 0).groupBy("ano", "id_municipio", "classe").agg(
        F.count(F.lit(1)).alias("estabelecimentos"), F.sum("empregos").alias("empregos"), F.sum(jobs.cast("double") * jobs).alias("quadrados")
    )
    return counts.join(municipality_keys, "id_municipio").join(industry_keys, "classe")


def industry_agglomeration(job_counts: DataFrame) -> DataFrame:
    """How much more a division's jobs gather in few regions than all jobs do,
    beyond what its large establishments explain (Ellison and Glaeser's index).

    The sum of squared differences runs over all regions, but those without
    the division only add their squared share of all jobs. So it is enough to
    correct the sum of these squares for the regions that have it."""
    measures = ("estabelecimentos", "empregos", "quadrados")
    region = _by_level(job_counts, "divisao", *measures).groupBy("nivel_geo", "ano", "id_regiao", "divisao").agg(*(F.sum(m).alias(m) for m in measures))
    year = Window.partitionBy("nivel_geo", "ano")
    region = region.withColumns({
        "regiao": F.sum("empregos").over(Window.partitionBy("nivel_geo", "ano", "id_regiao")), "total": F.sum("empregos").over(year),
        "setor": F.sum("empregos").over(Window.partitionBy("nivel_geo", "ano", "divisao")),
    })
    x, s = F.col("regiao") / F.col("total"), F.col("empregos") / F.col("setor")
    # A region's square counts once, spread over its divisions by their jobs.
    region = region.withColumn("espalhado", F.sum(x * F.col("empregos") / F.col("total")).over(year)).withColumn("sozinha", F.max("regiao").over(year) == F.col("total"))
    division = region.groupBy("nivel_geo", "ano", "divisao").agg(
        F.sum("estabelecimentos").alias("estabelecimentos"), F.sum("empregos").alias("empregos"), F.first("espalhado").alias("x2"), F.first("sozinha").alias("sozinha"),
        F.sum(s * (s - 2 * x)).alias("diferenca"), (F.sum("quadrados") / F.pow(F.first("setor").cast("double"), F.lit(2))).alias("h"),
    )
    room = 1 - F.col("x2")
    index = F.try_divide(F.col("diferenca") + F.col("x2") - room * F.col("h"), room * (1 - F.col("h")))
    alone = (F.col("estabelecimentos") == 1) | F.col("sozinha")
    return division.select("nivel_geo", "ano", "divisao", "estabelecimentos", "empregos", F.round(F.when(~alone, index), 6).alias("indice"))


def diversification_options(fact_div_micro: DataFrame) -> DataFrame:
    """The divisions that each microregion isn't specialized in, ranked by how
    close they are to those that it is: by how often the same microregions are
    specialized in both.

    Closeness is a short array for each division and year, so a microregion's
    ranking adds up a few array elements and needs no join with other regions."""
    special = F.when(F.col("indice_micro_nac") > 1, F.col("divisao"))
    regions = fact_div_micro.groupBy("ano", "id_microrregiao").agg(F.collect_set(special).alias("atuais"))
    pairs = regions.select("ano", F.explode("atuais").alias("divisao"), "atuais").select("ano", "divisao", F.explode("atuais").alias("outra"))
    counts = pairs.groupBy("ano", "divisao", "outra").agg(F.count(F.lit(1)).alias("k"))
    own = F.max(F.when(F.col("divisao") == F.col("outra"), F.col("k")))  # a division with itself: its regions
    both = counts.withColumn("k_d", own.over(Window.partitionBy("ano", "divisao"))).withColumn("k_e", own.over(Window.partitionBy("ano", "outra")))
    close = both.where("divisao <> outra").groupBy("ano", "divisao").agg(
        F.map_from_entries(F.collect_list(F.struct("outra", F.col("k") / F.greatest("k_d", "k_e")))).alias("perto")
    )
    divisions = fact_div_micro.select("ano", "divisao").distinct().join(close, ["ano", "divisao"], "left")
    array = F.transform(F.sequence(F.lit(0), F.lit(DIVISION_CODES - 1)), lambda e: F.coalesce(F.element_at("perto", e), F.lit(0.0)))
    year = divisions.select("ano", F.struct("divisao", array.alias("perto")).alias("d")).groupBy("ano").agg(F.collect_list("d").alias("divisoes"))
    options = regions.join(year, "ano").select("ano", "id_microrregiao", "atuais", F.inline("divisoes")).where(~F.array_contains("atuais", F.col("divisao")))

    def total(values: F.Column) -> F.Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    near = total(F.transform(F.array_sort("atuais"), lambda e: F.get("perto", e)))
    density = F.round(F.coalesce(F.try_divide(near, total(F.col("perto"))), F.lit(0.0)), 9)
    rank = F.row_number().over(Window.partitionBy("ano", "id_microrregiao").orderBy(F.desc("densidade"), "divisao"))
    return options.select("ano", "id_microrregiao", "divisao", density.alias("densidade")).withColumn("rank", rank)


# Equivalent DuckDB SQL over the enriched rows.
_LEVELS = "\nUNION ALL\n".join(
    f"SELECT '{g}' AS nivel_geo, ano, {c} AS id_regiao, secao, CAST(divisao AS INTEGER) AS divisao, jobs FROM enriched" for g, c in REGION_LEVELS.items()
)

GROWTH_DECOMPOSITION_SQL = with_enriched(
    """, c AS (SELECT nivel_geo, ano, id_regiao, secao, count(*) AS n FROM levels GROUP BY ALL),
y AS (SELECT nivel_geo, ano, sum(n) AS n FROM c GROUP BY ALL), s AS (SELECT nivel_geo, ano, secao, sum(n) AS n FROM c GROUP BY ALL),
pairs AS (
    SELECT coalesce(a.nivel_geo, b.nivel_geo) AS nivel_geo, coalesce(b.ano, a.ano + 1) AS ano, coalesce(a.id_regiao, b.id_regiao) AS id_regiao,
           coalesce(a.secao, b.secao) AS secao, coalesce(a.n, 0) AS n0, coalesce(b.n, 0) AS n1
    FROM c a FULL JOIN c b ON a.nivel_geo = b.nivel_geo AND a.id_regiao = b.id_regiao AND a.secao = b.secao AND b.ano = a.ano + 1
)
SELECT p.nivel_geo, p.ano, p.id_regiao, p.secao, p.n0 AS n_anterior, p.n1 AS n,
       round(p.n0 * (y1.n / y0.n - 1), 6) AS efeito_nacional,
       round(CASE WHEN p.n0 = 0 THEN 0 ELSE p.n0 * (coalesce(s1.n, 0) / s0.n - y1.n / y0.n) END, 6) AS efeito_setorial,
       round(CASE WHEN p.n0 = 0 THEN p.n1 ELSE p.n1 - p.n0 * (coalesce(s1.n, 0) / s0.n) END, 6) AS efeito_regional
FROM pairs p JOIN y y0 ON y0.nivel_geo = p.nivel_geo AND y0.ano = p.ano - 1 JOIN y y1 ON y1.nivel_geo = p.nivel_geo AND y1.ano = p.ano
LEFT JOIN s s0 ON s0.nivel_geo = p.nivel_geo AND s0.ano = p.ano - 1 AND s0.secao = p.secao
LEFT JOIN s s1 ON s1.nivel_geo = p.nivel_geo AND s1.ano = p.ano AND s1.secao = p.secao""",
    f"levels AS ({_LEVELS})",
)

INDUSTRY_AGGLOMERATION_SQL = with_enriched(
    r""", j AS (SELECT * REPLACE (coalesce(TRY_CAST(regexp_replace(trim(jobs), '\.0$', '') AS BIGINT), 0) AS jobs) FROM levels),
t AS (SELECT nivel_geo, ano, id_regiao, sum(jobs) AS w FROM j GROUP BY ALL),
x AS (SELECT nivel_geo, ano, id_regiao, w / sum(w) OVER (PARTITION BY nivel_geo, ano) AS x FROM t WHERE w > 0),
d AS (SELECT nivel_geo, ano, divisao, count(*) AS k, sum(jobs) AS w FROM j WHERE jobs > 0 GROUP BY ALL),
h AS (SELECT j.nivel_geo, j.ano, j.divisao, sum((j.jobs / d.w) ** 2) AS h FROM j JOIN d USING (nivel_geo, ano, divisao) GROUP BY ALL),
r AS (SELECT nivel_geo, ano, divisao, id_regiao, sum(jobs) AS w FROM j GROUP BY ALL),
g AS (
    SELECT d.nivel_geo, d.ano, d.divisao, sum((coalesce(r.w, 0) / d.w - x.x) ** 2) AS g, 1 - sum(x.x ** 2) AS room, count(*) AS regions
    FROM d JOIN x USING (nivel_geo, ano) LEFT JOIN r USING (nivel_geo, ano, divisao, id_regiao) GROUP BY ALL
)
SELECT nivel_geo, ano, divisao, k AS estabelecimentos, w AS empregos,
       CASE WHEN k > 1 AND regions > 1 THEN round((g - room * h) / (room * (1 - h)), 6) END AS indice
FROM d JOIN g USING (nivel_geo, ano, divisao) JOIN h USING (nivel_geo, ano, divisao)""",
    f"levels AS ({_LEVELS})",
)

DIVERSIFICATION_OPTIONS_SQL = with_enriched(
    """, m AS (SELECT ano, id_microrregiao AS r, divisao AS d FROM f WHERE indice_micro_nac > 1),
k AS (SELECT ano, d, count(*) AS k FROM m GROUP BY ALL),
c AS (
    SELECT a.ano, a.d, b.d AS e, count(*) / greatest(any_value(ka.k), any_value(kb.k)) AS c
    FROM m a JOIN m b ON a.ano = b.ano AND a.r = b.r AND a.d <> b.d
    JOIN k ka ON ka.ano = a.ano AND ka.d = a.d JOIN k kb ON kb.ano = b.ano AND kb.d = b.d GROUP BY a.ano, a.d, b.d
),
options AS (
    SELECT r.ano, r.r, o.d, coalesce((SELECT sum(c.c) FROM c JOIN m ON m.ano = c.ano AND m.d = c.e WHERE c.ano = r.ano AND c.d = o.d AND m.r = r.r)
                                     / (SELECT sum(c.c) FROM c WHERE c.ano = r.ano AND c.d = o.d), 0) AS x
    FROM (SELECT DISTINCT ano, id_microrregiao AS r FROM f) r JOIN (SELECT DISTINCT ano, divisao AS d FROM f) o ON r.ano = o.ano
    WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.ano = r.ano AND m.r = r.r AND m.d = o.d)
)
SELECT ano, r AS id_microrregiao, d AS divisao, round(x, 9) AS densidade,
       CAST(row_number() OVER (PARTITION BY ano, r ORDER BY round(x, 9) DESC, d) AS INTEGER) AS rank
FROM options""",
    f"f AS ({fact_select('micro', 'divisao')})",
)
