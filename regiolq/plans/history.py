"""Every published version of the location quotients with its period.

A year's facts change only when a delivery with rows of that year arrives or is
replaced. These moments are the year's versions. Rows are counted once per
delivery; a version's cells are the sums over the deliveries that counted then.
So the raw rows are read once, whatever the number of versions, and the usual
quotients are computed with a version in the place of the year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiolq.model import MAX_BENCHMARK_ROWS, Study
from regiolq.operators import enrich as E
from regiolq.operators import quotient as Q
from regiolq.operators.deliveries import MAX_DELIVERIES
from regiolq.plans.warehouse import Warehouse
from regiolq.sizing import bounded_broadcast

HISTORY = "fact_history"
CELL = ["nivel_geo", "nivel_setor", "ano", "id_regiao", "setor"]


def year_versions(study: Study, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two small tables: the versions (versao, ano, inicio, fim) and the
    deliveries that count in each (source_path, delivered_at, ano, versao)."""
    times = study.manifest.select("file_name", "delivered_at").distinct()
    later = F.lead("delivered_at").over(Window.partitionBy("file_name").orderBy("delivered_at"))
    spans = study.delivery_years(deliveries).join(times.withColumn("ate", later), ["file_name", "delivered_at"])
    moments = spans.select("ano", F.explode(F.array("delivered_at", "ate")).alias("inicio")).where("inicio IS NOT NULL").distinct()
    year = Window.partitionBy("ano").orderBy("inicio")
    # A version's number is its year's, followed by its place there.
    number = (F.coalesce("ano", F.lit(0)) * 100_000 + F.row_number().over(year)).cast("int")
    versions = moments.withColumn("versao", number).withColumn("fim", F.lead("inicio").over(year)).persist()
    v = versions.select("versao", F.col("ano").alias("v_ano"), "inicio")
    counts_then = F.col("ano").eqNullSafe(F.col("v_ano")) & (F.col("inicio") >= F.col("delivered_at")) & (F.col("ate").isNull() | (F.col("inicio") < F.col("ate")))
    return versions, spans.join(v, counts_then).select("source_path", "delivered_at", "ano", "versao").persist()


def fact_history(study: Study) -> DataFrame:
    """One row per longest period in which a cell's quotients stayed the same:
    the cell, valido_de, valido_ate (null while it lasts) and both quotients."""
    everything = study.manifest.select("source_path", "delivered_at", "file_name", F.col("ano").alias("ano_arquivo"), "layout").persist()
    deliveries = bounded_broadcast(everything, MAX_DELIVERIES, "delivery manifest")
    versions, members = year_versions(study, deliveries)
    keys = ["source_path", "delivered_at", "ano"]
    counts = study.conformed_by_delivery(deliveries).groupBy(*keys, "id_municipio", "classe").agg(F.count(F.lit(1)).alias("n"))
    m = bounded_broadcast(members.select(*(F.col(k).alias(f"m_{k}") for k in keys), "versao"), MAX_DELIVERIES, "versions")
    same = (F.col("source_path") == F.col("m_source_path")) & (F.col("delivered_at") == F.col("m_delivered_at")) & F.col("ano").eqNullSafe(F.col("m_ano"))
    rows = counts.join(m, same).groupBy(F.col("versao").alias("ano"), "id_municipio", "classe").agg(F.sum("n").alias("n"))
    cells = rows.join(study.municipality_keys, "id_municipio").join(study.industry_keys, "classe").select(*E.ENRICHED_COLUMNS, "n").persist()
    benchmark = bounded_broadcast(Q.benchmark(cells, list(Q.SECTOR_LEVELS)).persist(), MAX_BENCHMARK_ROWS, "quotient benchmark")
    published = Q.all_levels(cells, bench=benchmark).withColumnRenamed("ano", "versao")
    published = published.join(bounded_broadcast(versions, MAX_DELIVERIES, "versions"), "versao")
    # A period goes on while the cell is in the next version with equal quotients.
    of_cell = Window.partitionBy(*CELL).orderBy("versao")
    before = F.lag(F.struct("versao", "indice_nac", "indice_est")).over(of_cell)
    goes_on = before.eqNullSafe(F.struct((F.col("versao") - 1).alias("versao"), "indice_nac", "indice_est"))
    periods = published.withColumn("periodo", F.sum((~goes_on).cast("int")).over(of_cell))
    return periods.groupBy(*CELL, "periodo").agg(
        F.min("inicio").alias("valido_de"), F.max_by("fim", "versao").alias("valido_ate"), F.first("indice_nac").alias("indice_nac"), F.first("indice_est").alias("indice_est")
    ).drop("periodo")


def history_job(study: Study, wh: Warehouse) -> DataFrame:
    """Write the history, partitioned by year, and return it as written."""
    wh.replace_years(fact_history(study), HISTORY, whole=True)
    stored = wh.read(HISTORY)
    return stored.select("nivel_geo", "nivel_setor", F.col("ano").cast("int").alias("ano"), *stored.columns[2:-1])
