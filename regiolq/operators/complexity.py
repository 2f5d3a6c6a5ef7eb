"""Economic complexity index (ECI) of municipalities.

Per year, M(c, p) = 1 when municipality c is specialized in division p
(national quotient >= 1). With diversity k_c = sum_p M and ubiquity
k_p = sum_c M, the municipality matrix W = D_c^-1 M D_p^-1 M^T (c x c) and
the division matrix V = D_p^-1 M^T D_c^-1 M (p x p) share their non-zero
eigenvalues, and an eigenvector y of V gives the eigenvector x = D_c^-1 M y
of W for the same eigenvalue. ECI is x for the second-largest eigenvalue,
standardized over the year's municipalities and signed to correlate
positively with diversity.

Plan:

1. B(p, p') = sum_c M(c, p) M(c, p') / k_c is summed as vectors: every
   specialized cell (c, p) carries the dense row M(c, .) / k_c over division
   numbers, and a vector-sum aggregate per (year, p) adds them up. No pair
   rows are formed; the aggregate combines partially inside each task.
2. Per year, the symmetric matrix S = D_p^-1/2 B D_p^-1/2 (at most
   divisions x divisions, bounded by the industry dimension) is
   eigen-decomposed in one small pandas task.
3. The division eigenvector is broadcast back (years x divisions rows) and
   averaged over each municipality's divisions; mean, spread and sign are
   small per-year aggregates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolq.sizing import bounded_broadcast

# Eigenvalues closer than this are treated as repeated.
EIGEN_TOLERANCE = 1e-9

# Most (year, division) rows broadcast back onto the municipalities.
MAX_EIGEN_ROWS = 1_000_000


def specialization_matrix(fact_div_muni: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Specialized cells: ano, id_municipio, divisao, with k_c and k_p."""
    m = fact_div_muni.where(F.col("indice_muni_nac") >= threshold).select("ano", "id_municipio", "divisao")
    kc = m.groupBy("ano", "id_municipio").agg(F.count(F.lit(1)).alias("k_c"))
    kp = m.groupBy("ano", "divisao").agg(F.count(F.lit(1)).alias("k_p"))
    return m.join(kc, ["ano", "id_municipio"]).join(kp, ["ano", "divisao"])


def division_matrix(cells: DataFrame) -> DataFrame:
    """Rows of B per (ano, divisao) as a dense array over division numbers,
    with k_p."""
    largest = cells.agg(F.max("divisao")).first()[0] or 0
    rows = cells.groupBy("ano", "id_municipio", "k_c").agg(F.collect_list(F.struct("divisao", "k_p")).alias("_ps"))
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(largest)),
        lambda i: F.when(F.array_contains("_ps.divisao", i), F.lit(1.0) / F.col("k_c")).otherwise(F.lit(0.0)),
    )
    per_cell = rows.select("ano", array_to_vector(dense).alias("_row"), F.inline("_ps"))
    return per_cell.groupBy("ano", "divisao", "k_p").agg(
        vector_to_array(Summarizer.sum(F.col("_row"))).alias("b")
    )


def _second_eigenvector(pdf: pd.DataFrame) -> pd.DataFrame:
    """One year's division matrix -> the V-eigenvector of its second-largest
    eigenvalue (no rows when that eigenvalue is repeated)."""
    pdf = pdf.sort_values("divisao")
    ps = pdf["divisao"].to_numpy()
    kp = pdf["k_p"].to_numpy(dtype=float)
    b = np.stack(pdf["b"].to_numpy())[:, ps]
    s = b / np.sqrt(np.outer(kp, kp))
    vals, vecs = np.linalg.eigh((s + s.T) / 2)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    empty = pd.DataFrame({"ano": pd.Series(dtype="int32"), "divisao": pd.Series(dtype="int32"),
                          "y": pd.Series(dtype="float64")})
    if len(vals) < 2 or abs(vals[0] - vals[1]) < EIGEN_TOLERANCE:
        return empty
    if len(vals) > 2 and abs(vals[1] - vals[2]) < EIGEN_TOLERANCE:
        return empty
    y = vecs[:, 1] / np.sqrt(kp)
    return pd.DataFrame({"ano": pdf["ano"].iloc[0], "divisao": ps, "y": y})


def economic_complexity(fact_div_muni: DataFrame) -> DataFrame:
    """ano, id_municipio, diversidade, eci."""
    cells = specialization_matrix(fact_div_muni).persist()
    b = division_matrix(cells)
    y = b.groupBy("ano").applyInPandas(_second_eigenvector, "ano int, divisao int, y double").persist()
    # years x divisions rows: bounded by the industry dimension.
    x = (
        cells.join(bounded_broadcast(y, MAX_EIGEN_ROWS, "division eigenvectors"), ["ano", "divisao"])
        .groupBy("ano", "id_municipio", "k_c")
        .agg((F.sum("y") / F.col("k_c")).alias("x"))
    )
    stats = x.groupBy("ano").agg(
        F.avg("x").alias("_mu"),
        F.stddev_pop("x").alias("_sd"),
        F.corr("x", F.col("k_c").cast("double")).alias("_r"),
    )
    sign = F.when(F.col("_r") < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    return x.join(bounded_broadcast(stats.persist(), MAX_EIGEN_ROWS, "year statistics"), "ano").select(
        F.col("ano").cast("int").alias("ano"),
        "id_municipio",
        F.col("k_c").cast("long").alias("diversidade"),
        (sign * (F.col("x") - F.col("_mu")) / F.col("_sd")).alias("eci"),
    )
