"""Location quotients.

For a year, a region r in state u and a sector s, with n(...) a sum of the
measure (establishment rows, or jobs) over the enriched rows::

    share(r, s)  = n(r, s) / n(r)
    LQ national  = share(r, s) / (n(s) / N)
    LQ state     = share(r, s) / (n(u, s) / n(u))

in doubles, in that order; a non-finite result becomes 0, then the value is
rounded to 3 decimals with ties to even. Only observed cells get a row.

Plan (any number of grains in one pass):

1. the pre-aggregated cells are exploded into one row per requested grain
   and summed per (grain, year, state, region, sector): one shuffle of cells;
2. the region total n(r) is a window over those sums partitioned by
   (grain, year, state, region); a region holds one row per sector;
3. the benchmark table holds, per (sector level, year, state, sector),
   n(u,s), n(u), n(s) and N. It is repartitioned by (sector level, year) so
   its three windows share one shuffle. It has at most years x states x
   sectors rows; callers check its size and broadcast it onto the sums.

Every sum reads pre-aggregated cells, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiolq.functions.codes import clean_quotient
from regiolq.operators.enrich import with_enriched

# Sector levels, coarse to fine.
SECTOR_LEVELS = ("secao", "divisao")


def sector_number(level: str) -> Column:
    """The integer sector number of a sector level, from the cells."""
    return F.col("secao") if level == "secao" else F.col("divisao").try_cast("int")

# Region level -> key column.
REGION_LEVELS = {
    "muni": "id_municipio",
    "micro": "id_microrregiao",
    "meso": "id_mesorregiao",
}

GRAINS = [(g, s) for g in ("muni", "micro", "meso") for s in ("secao", "divisao")]

# Fact table name of each grain.
FACT_TABLES = {(g, s): f"fact_{s[:3]}_{g}" for g, s in GRAINS}

GRAIN_KEYS = ["nivel_geo", "nivel_setor", "ano", "id_regiao", "setor"]


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def _explode_grains(cells: DataFrame, grains: list[tuple[str, str]], measure: str) -> DataFrame:
    """One row per cell and grain: nivel_geo, nivel_setor, ano, id_uf,
    id_regiao, setor, m."""
    tagged = F.array(
        *[
            F.struct(
                F.lit(g).alias("nivel_geo"),
                F.lit(s).alias("nivel_setor"),
                F.col(REGION_LEVELS[g]).alias("id_regiao"),
                sector_number(s).alias("setor"),
            )
            for g, s in grains
        ]
    )
    return cells.select("ano", "id_uf", F.col(measure).alias("m"), F.inline(tagged))


def benchmark(cells: DataFrame, sector_levels: list[str], measure: str = "n") -> DataFrame:
    """Per (nivel_setor, ano, id_uf, setor): w_us, w_u (state), w_s (nation,
    sector) and w_all (nation)."""
    tagged = F.array(
        *[F.struct(F.lit(s).alias("nivel_setor"), sector_number(s).alias("setor")) for s in sector_levels]
    )
    b = (
        cells.select("ano", "id_uf", F.col(measure).alias("m"), F.inline(tagged))
        .groupBy("nivel_setor", "ano", "id_uf", "setor")
        .agg(F.sum("m").alias("w_us"))
        # One shuffle by (level, year) serves the three windows below.
        .repartition("nivel_setor", "ano")
    )
    year = ["nivel_setor", "ano"]
    return (
        b.withColumn("w_u", F.sum("w_us").over(Window.partitionBy(*year, "id_uf")))
        .withColumn("w_s", F.sum("w_us").over(Window.partitionBy(*year, "setor")))
        .withColumn("w_all", F.sum("w_us").over(Window.partitionBy(*year)))
    )


def quotients(
    cells: DataFrame,
    grains: list[tuple[str, str]],
    measure: str = "n",
    bench: DataFrame | None = None,
) -> DataFrame:
    """Columns: nivel_geo, nivel_setor, ano, id_regiao, setor, id_uf, the
    sums w_rs, w_r, w_us, w_u, w_s, w_all, and indice_nac, indice_est.

    ``bench`` is the ``benchmark`` of the same cells and measure, already
    size-checked and broadcast by the caller; when omitted it is built here
    and the planner picks the join from measured sizes.
    """
    region_key = ["nivel_geo", "nivel_setor", "ano", "id_uf", "id_regiao"]
    g = (
        _explode_grains(cells, grains, measure)
        .groupBy(*region_key, "setor")
        .agg(F.sum("m").alias("w_rs"))
        .withColumn("w_r", F.sum("w_rs").over(Window.partitionBy(*region_key)))
    )
    if bench is None:
        bench = benchmark(cells, sorted({s for _, s in grains}), measure)
    # Null-safe on the year, as the windows are: an unreadable year stays one
    # group of its own instead of vanishing from the join.
    b = bench.select([F.col(c).alias(f"_b_{c}") for c in bench.columns])
    on = (
        (F.col("nivel_setor") == F.col("_b_nivel_setor"))
        & F.col("ano").eqNullSafe(F.col("_b_ano"))
        & (F.col("id_uf") == F.col("_b_id_uf"))
        & (F.col("setor") == F.col("_b_setor"))
    )
    q = g.join(b, on).select(
        *g.columns, *[F.col(f"_b_{c}").alias(c) for c in ("w_us", "w_u", "w_s", "w_all")]
    )
    share = F.try_divide(_d("w_rs"), _d("w_r"))
    return q.select(
        "nivel_geo",
        "nivel_setor",
        F.col("ano").cast("int").alias("ano"),
        "id_regiao",
        F.col("setor").cast("int").alias("setor"),
        "id_uf",
        "w_rs",
        "w_r",
        "w_us",
        "w_u",
        "w_s",
        "w_all",
        clean_quotient(share, F.try_divide(_d("w_s"), _d("w_all"))).alias("indice_nac"),
        clean_quotient(share, F.try_divide(_d("w_us"), _d("w_u"))).alias("indice_est"),
    )


def all_levels(cells: DataFrame, measure: str = "n", bench: DataFrame | None = None) -> DataFrame:
    """The six grains in one table: nivel_geo, nivel_setor, ano, id_regiao,
    setor, indice_nac, indice_est."""
    return quotients(cells, GRAINS, measure, bench).select(*GRAIN_KEYS, "indice_nac", "indice_est")


def as_fact(lq: DataFrame, geo_level: str, sector_level: str) -> DataFrame:
    """One grain of a quotient table under its fact column names, e.g.
    ano, id_municipio, secao, indice_muni_nac, indice_muni_est."""
    return lq.where((F.col("nivel_geo") == geo_level) & (F.col("nivel_setor") == sector_level)).select(
        "ano",
        F.col("id_regiao").alias(REGION_LEVELS[geo_level]),
        F.col("setor").alias(sector_level),
        F.col("indice_nac").alias(f"indice_{geo_level}_nac"),
        F.col("indice_est").alias(f"indice_{geo_level}_est"),
    )


def fact(
    cells: DataFrame, geo_level: str, sector_level: str, measure: str = "n", bench: DataFrame | None = None
) -> DataFrame:
    """One fact table, with the column names of its grain."""
    lq = quotients(cells, [(geo_level, sector_level)], measure, bench)
    return as_fact(lq, geo_level, sector_level)


def regional_share(cells: DataFrame) -> DataFrame:
    """Per year, municipality and section: n and share = n(r,s) / n(r)."""
    c = cells.groupBy("ano", "id_uf", "id_municipio", "secao").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("ano", "id_uf", "id_municipio"))
    return c.select(
        "ano", "id_municipio", "secao", "n", F.try_divide(_d("n"), total.cast("double")).alias("share")
    )


def national_share(cells: DataFrame) -> DataFrame:
    """Per year and sector (both levels): n, the year's total and share."""
    b = benchmark(cells, list(SECTOR_LEVELS))
    s = b.groupBy("ano", "nivel_setor", "setor").agg(F.sum("w_us").alias("n"), F.first("w_all").alias("total"))
    return s.select(
        F.col("ano").cast("int").alias("ano"),
        "nivel_setor",
        F.col("setor").cast("int").alias("setor"),
        "n",
        "total",
        F.try_divide(_d("n"), _d("total")).alias("share"),
    )


def state_share(cells: DataFrame) -> DataFrame:
    """Per year, state and sector (both levels): n, the state's total, share."""
    b = benchmark(cells, list(SECTOR_LEVELS))
    return b.select(
        F.col("ano").cast("int").alias("ano"),
        "id_uf",
        "nivel_setor",
        F.col("setor").cast("int").alias("setor"),
        F.col("w_us").alias("n"),
        F.col("w_u").alias("total"),
        F.try_divide(_d("w_us"), _d("w_u")).alias("share"),
    )


# Equivalent DuckDB SQL: the quotients written with plain window
# sums over the enriched rows, an independent statement of the definition.
_SECTOR_SQL = {"secao": "secao", "divisao": "TRY_CAST(divisao AS INTEGER)"}


def _clean_sql(expr: str) -> str:
    return (
        f"round_even((CASE WHEN ({expr}) IS NULL OR isnan({expr}) OR isinf({expr}) THEN 0.0 "
        f"ELSE ({expr}) END) * 1000, 0) / 1000"
    )


def _quotient_select(geo_level: str, sector_level: str, measure: str = "count(*)") -> str:
    region = REGION_LEVELS[geo_level]
    return f"""
    SELECT ano, r, s, w_rs, w_r,
           {_clean_sql("(w_rs / w_r) / (w_s / w_all)")} AS nac,
           {_clean_sql("(w_rs / w_r) / (w_us / w_u)")} AS est
    FROM (
        SELECT ano, r, s, CAST(w AS DOUBLE) AS w_rs,
               CAST(sum(w) OVER (PARTITION BY ano, id_uf, r) AS DOUBLE) AS w_r,
               CAST(sum(w) OVER (PARTITION BY ano, id_uf, s) AS DOUBLE) AS w_us,
               CAST(sum(w) OVER (PARTITION BY ano, id_uf) AS DOUBLE) AS w_u,
               CAST(sum(w) OVER (PARTITION BY ano, s) AS DOUBLE) AS w_s,
               CAST(sum(w) OVER (PARTITION BY ano) AS DOUBLE) AS w_all
        FROM (
            SELECT ano, id_uf, {region} AS r, {_SECTOR_SQL[sector_level]} AS s, {measure} AS w
            FROM enriched GROUP BY ano, id_uf, {region}, {_SECTOR_SQL[sector_level]}
        )
    )"""


def fact_select(geo_level: str, sector_level: str, measure: str = "count(*)") -> str:
    """One fact as a SELECT over the ``enriched`` CTE."""
    region = REGION_LEVELS[geo_level]
    return (
        f"SELECT ano, r AS {region}, CAST(s AS INTEGER) AS {sector_level}, nac AS indice_{geo_level}_nac, "
        f"est AS indice_{geo_level}_est FROM ({_quotient_select(geo_level, sector_level, measure)})"
    )


def fact_sql(geo_level: str, sector_level: str, measure: str = "count(*)") -> str:
    return with_enriched(fact_select(geo_level, sector_level, measure))


def all_levels_select() -> str:
    """The six grains as one SELECT over the ``enriched`` CTE."""
    return "\nUNION ALL\n".join(
        f"SELECT '{g}' AS nivel_geo, '{s}' AS nivel_setor, ano, r AS id_regiao, CAST(s AS INTEGER) AS setor, "
        f"nac AS indice_nac, est AS indice_est FROM ({_quotient_select(g, s)})"
        for g, s in GRAINS
    )


def all_levels_sql() -> str:
    return with_enriched(all_levels_select())


LQ_SECTION_MUNICIPALITY_SQL = fact_sql("muni", "secao")
LQ_DIVISION_MUNICIPALITY_SQL = fact_sql("muni", "divisao")
LQ_SECTION_MICROREGION_SQL = fact_sql("micro", "secao")
LQ_DIVISION_MICROREGION_SQL = fact_sql("micro", "divisao")
LQ_SECTION_MESOREGION_SQL = fact_sql("meso", "secao")
LQ_DIVISION_MESOREGION_SQL = fact_sql("meso", "divisao")
LQ_ALL_LEVELS_SQL = all_levels_sql()

# Jobs read as numbers: trimmed text, an optional '.0' suffix, else 0.
_JOBS_SQL = "sum(coalesce(TRY_CAST(regexp_replace(trim(jobs), '\\.0$', '') AS BIGINT), 0))"
LQ_WEIGHTED_SQL = fact_sql("muni", "secao", _JOBS_SQL)


# Enriched rows per (year, state, sector level, sector).
_SECTOR_STATE_COUNTS = "\nUNION ALL\n".join(
    f"SELECT ano, id_uf, '{s}' AS nivel_setor, {_SECTOR_SQL[s]} AS setor, count(*) AS n FROM enriched "
    f"GROUP BY ano, id_uf, {_SECTOR_SQL[s]}"
    for s in SECTOR_LEVELS
)

REGIONAL_SHARE_SQL = with_enriched(
    """SELECT ano, id_municipio, secao, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY ano, id_municipio) AS share
FROM (SELECT ano, id_municipio, secao, count(*) AS n FROM enriched GROUP BY ano, id_municipio, secao)"""
)

NATIONAL_SHARE_SQL = with_enriched(
    f"""SELECT ano, nivel_setor, CAST(setor AS INTEGER) AS setor, n, total, CAST(n AS DOUBLE) / total AS share
FROM (
    SELECT ano, nivel_setor, setor, sum(n) AS n,
           sum(sum(n)) OVER (PARTITION BY ano, nivel_setor) AS total
    FROM ({_SECTOR_STATE_COUNTS}) GROUP BY ano, nivel_setor, setor
)"""
)

STATE_SHARE_SQL = with_enriched(
    f"""SELECT ano, id_uf, nivel_setor, CAST(setor AS INTEGER) AS setor, n,
       sum(n) OVER (PARTITION BY ano, id_uf, nivel_setor) AS total,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY ano, id_uf, nivel_setor) AS share
FROM ({_SECTOR_STATE_COUNTS})"""
)
