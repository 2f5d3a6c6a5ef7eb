"""Layer jobs: idempotent rebuilds, key checks, file formats, refresh."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from regiolq import catalog
from regiolq.model import Study
from regiolq.operators.deliveries import superseded_deliveries
from regiolq.sources.tables import ALL_TABLES
from regiolq.sources.text_files import read_delivery_files


def table_rows(wh, name):
    return sorted(map(tuple, wh.read(name).collect()), key=repr)


def test_unknown_extension_is_rejected():
    from regiolq.sources.text_files import file_layout

    assert file_layout("ESTB2019.txt") == "txt"
    for bad in ("a.json", "a.TXT", "ESTB2019"):
        with pytest.raises(ValueError, match=bad):
            file_layout(bad)


def test_text_files_read_by_column_name(spark, scratch_dir):
    # Two made-up deliveries of the semicolon layout with reordered columns.
    a = os.path.join(scratch_dir, "ESTB2019.txt")
    b = os.path.join(scratch_dir, "ESTB2020.txt")
    with open(a, "w", encoding="latin-1") as f:
        f.write("Município;CNAE 2.0 Classe;Qtd Vínculos Ativos\n110001;1113;3\n110002;000-1;0\n")
    with open(b, "w", encoding="latin-1") as f:
        f.write("CNAE 2.0 Classe;Qtd Vínculos Ativos;Município\n10112;5;120001\n")
    c = os.path.join(scratch_dir, "ESTB2021.csv")
    with open(c, "w", encoding="utf-8") as f:
        f.write("ano,id_municipio,cnae_2,quantidade_vinculos_ativos\n2021,1100015,1113.0,8.0\n")
    got = read_delivery_files(spark, [a, b, c])
    rows = sorted((r["municipio"], r["cnae_classe"], r["qtd_vinculos_ativos"]) for r in got["txt"].collect())
    assert rows == [("110001", "1113", "3"), ("110002", "000-1", "0"), ("120001", "10112", "5")]
    assert got["csv"].select("cnae_2").collect()[0][0] == "1113.0"
    assert got["txt"].where(F.col("source_path").endswith("ESTB2020.txt")).count() == 1


def test_bronze_keeps_current_deliveries_only(spark):
    d = data_dir("sf0.001")
    bronze = catalog.bronze_ingest(spark, d)
    st = Study.of(spark, d)
    assert bronze.count() == st.conformed.count()
    assert bronze.where(F.col("layout") == "txt").where(F.col("classe") == "000-1").count() == 0


def warehouse_tables(wh):
    names = ("bronze", "establishments", "rejected_rows", "fact_sec_muni", "fact_div_meso", "fact_sec_muni_mv", "fact_div_meso_mv", "dim_cnae", "dim_uf")
    return {t: table_rows(wh, t) for t in names}


def test_layout_follows_the_columns(spark, scratch_dir):
    source, folder = data_dir("sf0.001"), f"{scratch_dir}/in"
    os.mkdir(folder)
    for name in ALL_TABLES[2:]:
        shutil.copyfile(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    swapped = {"estb_txt": "estb_csv", "estb_csv": "estb_txt"}
    for name, other in swapped.items():
        shutil.copyfile(f"{source}/{name}.parquet", f"{folder}/{other}.parquet")
    got, want = (catalog.establishment_conform(spark, d) for d in (folder, source))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    shutil.copyfile(f"{source}/estb_csv.parquet", f"{folder}/estb_csv.parquet")
    renamed = spark.read.parquet(f"{source}/estb_txt.parquet").withColumnRenamed("cnae_classe", "klasse")
    renamed.write.mode("overwrite").parquet(f"{folder}/estb_txt.parquet")
    with pytest.raises(ValueError, match="cnae_classe.*klasse"):
        catalog.establishment_conform(spark, folder)
