"""What a municipality's specializations stand for: which ones are more than
chance, when its economy changed course, and which industries settle together.

All of them read counts per (year, municipality, class), never raw rows. What
is gathered in one task is bounded by the regions, years and industry classes
that exist, however many establishments are counted.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiolq.operators.quotient import sector_number

# Expected share of false finds among the significant specializations.
FALSE_FINDS = 0.05
# Splits of a history whose costs differ by less are equally good.
EQUAL_COSTS = 1e-6


def chance_of_at_least(found: np.ndarray, drawn: np.ndarray, marked: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The chance that ``drawn`` of ``total`` rows, taken without replacement,
    hold ``found`` or more of the ``marked`` ones, per element.

    The chances of all counts are added up relative to that of ``found``, each
    from its neighbour, so no factorial is needed and no digits are lost."""
    found, drawn, marked, total = (np.asarray(a, np.float64) for a in (found, drawn, marked, total))

    def side(step: int) -> np.ndarray:
        """The sum over the counts above (1) or below (-1) ``found``."""
        sums, rows, k, term = np.zeros(len(found)), np.arange(len(found)), found.copy(), np.ones(len(found))
        while len(rows):
            r, m, n = drawn[rows], marked[rows], total[rows]
            if step > 0:
                ratio = (m - k) * (r - k) / ((k + 1) * (n - m - r + k + 1))
            else:
                ratio = k * (n - m - r + k) / ((m - k + 1) * (r - k + 1))
            term, k = term * ratio, k + step
            sums[rows] += term
            # Terms shrink ever faster once they shrink.
            on = (term > 0) & np.isfinite(term) & ((ratio >= 1) | (term > 1e-20 * sums[rows]))
            rows, k, term = rows[on], k[on], term[on]
        return sums

    with np.errstate(over="ignore"):
        return 1 / (1 + side(-1) / (1 + side(1)))


def significant_specializations(cells: DataFrame) -> DataFrame:
    """Per year, municipality and division how many establishments to expect,
    the chance of at least as many as there are, and whether that is small
    enough among all pairs of the year (Benjamini and Hochberg's rule)."""
    year, sector = Window.partitionBy("ano"), sector_number("divisao").cast("int").alias("divisao")
    pairs = cells.groupBy("ano", "id_municipio", sector).agg(F.sum("n").alias("n")).withColumns({
        "n_r": F.sum("n").over(Window.partitionBy("ano", "id_municipio")), "n_d": F.sum("n").over(Window.partitionBy("ano", "divisao")),
        "total": F.sum("n").over(year),
    })

    @F.pandas_udf("double")
    def chance(n: pd.Series, n_r: pd.Series, n_d: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(chance_of_at_least(n, n_r, n_d, total))

    def first(key: str, other: str) -> F.Column:
        """1 for one row of each value of ``key`` in a year, else 0."""
        return (F.row_number().over(Window.partitionBy("ano", key).orderBy(other)) == 1).cast("long")

    rows = pairs.withColumns({"p": chance("n", "n_r", "n_d", "total"), "town": first("id_municipio", "divisao"), "division": first("divisao", "id_municipio")})
    rows = rows.withColumn("m", F.sum("town").over(year) * F.sum("division").over(year))
    number = F.row_number().over(year.orderBy("p"))
    rows = rows.withColumn("passing", F.when(F.col("p") <= FALSE_FINDS * number / F.col("m"), F.col("p")))
    return rows.select(
        "ano", "id_municipio", "divisao", "n", (F.col("n_r").cast("double") * F.col("n_d") / F.col("total")).alias("esperado"),
        F.round("p", 9).alias("valor_p"), F.coalesce(F.col("p") <= F.max("passing").over(year), F.lit(False)).alias("significativa"),
    )


def log_gamma(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.lgamma, values.ravel().tolist()), np.float64, values.size).reshape(values.shape)


def best_split(counts: np.ndarray, sections: int) -> list[int]:
    """Where the phases of a history end (exclusive), given its rows per year
    and section. A phase costs what it takes to tell its rows' sections, and
    where it ends."""
    years = len(counts)
    sums = np.vstack([np.zeros(counts.shape[1], np.int64), np.cumsum(counts, axis=0)])

    costs = np.full((years, years + 1), np.inf)
    for start in range(years):
        own = sums[start + 1 :] - sums[start]
        told = log_gamma(own.sum(axis=1) + sections) - log_gamma(own + 1).sum(axis=1)
        costs[start, start + 1 :] = told - math.lgamma(sections) + math.log(years)
    # rest[p][i]: the least cost of the years from i on in p phases.
    rest = [np.append(np.full(years, np.inf), 0.0)]
    for _ in range(years):
        rest.append(np.append((costs + rest[-1]).min(axis=1), np.inf))
    most = min(r[0] for r in rest) + EQUAL_COSTS
    phases = next(p for p, r in enumerate(rest) if r[0] <= most)
    ends, start = [], 0
    for left in range(phases - 1, -1, -1):
        end = int(np.flatnonzero(costs[start] + rest[left] <= most)[0])
        most, start = most - costs[start, end], end
        ends.append(end)
    return ends


def vocation_phases(cells: DataFrame) -> DataFrame:
    """Each municipality's history in phases of a stable mix of sections, with
    the section that gained most at the start of each phase."""
    dated = cells.where("ano IS NOT NULL")
    sections = dated.select("secao").distinct().count()
    yearly = dated.groupBy("id_municipio", "ano", F.col("secao").cast("int").alias("secao")).agg(F.sum("n").alias("n"))

    def split(rows: pa.Table) -> pa.Table:
        years, year = np.unique(rows["ano"].to_numpy(), return_inverse=True)
        names, section = np.unique(rows["secao"].to_numpy(), return_inverse=True)
        counts = np.zeros((len(years), len(names)), np.int64)
        counts[year, section] = rows["n"].to_numpy()
        ends = np.array(best_split(counts, sections))
        starts = np.append(0, ends[:-1])
        own = np.add.reduceat(counts, starts)
        rise = np.round(np.diff(own / own.sum(axis=1, keepdims=True), axis=0), 9)
        return pa.table({
            "id_municipio": [rows["id_municipio"][0].as_py()] * len(ends), "fase": pa.array(np.arange(1, len(ends) + 1), pa.int32()),
            "ano_inicio": years[starts], "ano_fim": years[ends - 1], "n": own.sum(axis=1),
            "secao_em_alta": pa.array([None, *names[rise.argmax(axis=1)].tolist()], pa.int32()),
        })

    return yearly.groupBy("id_municipio").applyInArrow(
        split, "id_municipio string, fase int, ano_inicio int, ano_fim int, n bigint, secao_em_alta int"
    )


def closest_links(regions: np.ndarray, classes: np.ndarray) -> list[tuple[int, int, float]]:
    """The links that join classes most closely without closing a circle, from
    the (region, class) numbers of all specializations."""
    special = np.zeros((regions.max() + 1, classes.max() + 1), np.float32)
    special[regions, classes] = 1
    both = np.rint(special.T @ special).astype(np.int64)
    a, b = np.nonzero(np.triu(both, 1))
    own = both.diagonal()
    close = both[a, b] / np.maximum(own[a], own[b])
    group, links = np.arange(len(own)), []
    for i in np.lexsort((b, a, -close)).tolist():
        one, other = group[a[i]], group[b[i]]
        if one != other:
            group[group == other] = one
            links.append((int(a[i]), int(b[i]), float(close[i])))
            if len(links) == len(own) - 1:
                break
    return links


def industry_links(cells: DataFrame) -> DataFrame:
    """Per year the closest links between industry classes: how often the same
    microregions are specialized in both. Cut at any closeness, the links left
    join the same clusters as all pairs that close would."""
    counts = cells.groupBy("ano", "id_microrregiao", "classe").agg(F.sum("n").alias("n"))

    def total(*keys: str) -> F.Column:
        return F.sum("n").over(Window.partitionBy("ano", *keys)).cast("decimal(19,0)")

    totals = {"todas": total(), "da_regiao": total("id_microrregiao"), "da_classe": total("classe")}
    special = counts.withColumns(totals).where(F.col("n").cast("decimal(19,0)") * F.col("todas") > F.col("da_regiao") * F.col("da_classe"))

    def link(rows: pa.Table) -> pa.Table:
        regions, _ = pd.factorize(rows["id_microrregiao"].to_pandas())
        classes, names = pd.factorize(rows["classe"].to_pandas(), sort=True)
        links = closest_links(regions, classes)
        return pa.table({
            "ano": pa.array([rows["ano"][0].as_py()] * len(links), pa.int32()),
            "classe_a": pa.array([names[a] for a, _, _ in links], pa.string()), "classe_b": pa.array([names[b] for _, b, _ in links], pa.string()),
            "proximidade": pa.array([p for _, _, p in links], pa.float64()),
        })

    return special.select(F.col("ano").cast("int").alias("ano"), "id_microrregiao", "classe").groupBy("ano").applyInArrow(
        link, "ano int, classe_a string, classe_b string, proximidade double"
    )
