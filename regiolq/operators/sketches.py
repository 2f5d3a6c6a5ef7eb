"""Approximate and sampled reports that stay cheap at any scale.

* distinct classes per municipality: a HyperLogLog++ sketch per group,
  merged across tasks (``approx_count_distinct``), so no class list is ever
  built for a municipality;
* quotient quantiles per section: Greenwald-Khanna summaries
  (``percentile_approx``) merged across tasks;
* heavy-hitter municipalities: exact counts from the partially aggregated
  cells (a hash aggregate spills instead of growing without bound), tested
  against the year total;
* a quick quotient estimate from a Bernoulli sample of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summaries: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000

QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_distinct_classes(enriched: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """ano, id_municipio, classes_aprox."""
    return enriched.groupBy("ano", "id_municipio").agg(
        F.approx_count_distinct("classe", rsd).cast("long").alias("classes_aprox")
    )


def approx_lq_quantiles(fact_sec_muni: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """ano, secao, p25, p50, p75, p90 of the municipal national quotients."""
    q = F.percentile_approx("indice_muni_nac", list(QUANTILES), accuracy)
    r = fact_sec_muni.groupBy("ano", "secao").agg(q.alias("_q"))
    return r.select("ano", "secao", *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)])


def heavy_hitters(cells: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Municipalities holding at least ``threshold`` of a year's rows:
    ano, id_municipio, n_estimado."""
    per_muni = cells.groupBy("ano", "id_municipio").agg(F.sum("n").alias("n_estimado"))
    per_year = cells.groupBy("ano").agg(F.sum("n").alias("_total"))
    return (
        per_muni.join(per_year, "ano")
        .where(F.col("n_estimado") >= F.lit(threshold) * F.col("_total"))
        .select("ano", "id_municipio", "n_estimado")
    )


def sample_rows(conformed: DataFrame, fraction: float, seed: int) -> DataFrame:
    """A Bernoulli sample of the rows (each kept with probability ``fraction``)."""
    return conformed.sample(withReplacement=False, fraction=fraction, seed=seed)


# Equivalent DuckDB SQL for the exact heavy-hitter report.
def _heavy_hitters_sql() -> str:
    from regiolq.operators.enrich import with_enriched

    return with_enriched(
        """SELECT ano, id_municipio, n AS n_estimado FROM (
    SELECT ano, id_municipio, count(*) AS n, sum(count(*)) OVER (PARTITION BY ano) AS total
    FROM enriched GROUP BY ano, id_municipio
) WHERE n >= CAST(0.01 AS DOUBLE) * total"""
    )


HEAVY_HITTERS_SQL = _heavy_hitters_sql()
