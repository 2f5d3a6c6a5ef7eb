"""Loading raw text files, and the history of published quotients."""

import os

from pyspark.sql import functions as F

from table_checks import data_dir
from regiolq import catalog
from regiolq.model import Study
from regiolq.operators import quotient as Q
from regiolq.operators.deliveries import superseded_deliveries
from regiolq.plans import file_ingest as I


def put(folder, name, text, encoding="utf-8"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def loaded(wh):
    rows = wh.read(I.ROWS).select("source_path", F.col("ano").cast("int"), "id_municipio", "classe").collect()
    return sorted(map(tuple, rows), key=repr)


def refused(wh):
    return {r.source_path: r.reason for r in wh.read(I.REFUSED).collect()}


def test_history_gives_back_every_publication(spark):
    study = Study.of(spark, data_dir("sf0.001"))
    history = catalog.fact_history(spark, data_dir("sf0.001")).cache()

    def same(a, b):
        return a.select(*b.columns).exceptAll(b).isEmpty() and b.exceptAll(a.select(*b.columns)).isEmpty()

    assert same(history.where("valido_ate IS NULL"), study.all_levels)
    times = sorted(r.delivered_at for r in study.manifest.select("delivered_at").distinct().collect())
    moment = times[-3]
    then = superseded_deliveries(study.manifest.where(F.col("delivered_at") <= moment), earliest=False)
    published = Q.all_levels(study.cells_of(study.conformed_with_file(then)))
    assert same(history.where((F.col("valido_de") <= moment) & (F.col("valido_ate").isNull() | (F.col("valido_ate") > moment))), published)
    # Equal neighbours are one period: a new one starts with other quotients or after a gap.
    ends = history.select(*Q.GRAIN_KEYS, F.col("valido_ate").alias("valido_de"), "indice_nac", "indice_est")
    assert history.join(ends, [*Q.GRAIN_KEYS, "valido_de", "indice_nac", "indice_est"]).isEmpty()
    assert history.where("valido_ate <= valido_de").isEmpty() and not history.where("valido_ate IS NOT NULL").isEmpty()
