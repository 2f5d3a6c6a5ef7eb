"""Size guard of broadcasts, dictionary reader, raw code forms."""

import os

from pyspark.sql import functions as F

from regiolq.operators import quality
from regiolq.sizing import bounded_broadcast
from regiolq.sources.text_files import read_dictionary_csv


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_bound(spark):
    big = spark.range(0, 5000).withColumnRenamed("id", "k")
    small = spark.range(0, 50).withColumnRenamed("id", "k")
    ok = big.join(bounded_broadcast(small, 100), "k")
    over = big.join(bounded_broadcast(big.select("k"), 100), "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "BroadcastHashJoin" in plan_of(ok)
        assert "BroadcastHashJoin" not in plan_of(over)
        assert over.count() == 5000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_dictionary_reader_keeps_file_order(spark, scratch_dir):
    # A made-up dictionary where one class repeats further down.
    p = os.path.join(scratch_dir, "dicionario.csv")
    with open(p, "w", encoding="utf-8") as f:
        f.write("classe,divisao,descricao_divisao,descricao_secao\n")
        f.write("01113,01,Lavouras,Agropecuária\n10112,10,Alimentos,Indústria\n1113,1,Repetida,Agro\n")
    d = read_dictionary_csv(spark, p).orderBy("line_no").collect()
    assert [r["descricao_divisao"] for r in d] == ["Lavouras", "Alimentos", "Repetida"]


def test_code_forms_in_order(spark):
    df = spark.createDataFrame(
        [(None,), ("000-1",), (" 123",), ("1113.0",), ("01113",), ("12a",)], "classe_bruta string"
    ).withColumn("municipio_bruto", F.lit("110001")).withColumn("file_name", F.lit("f.txt"))
    got = {r["forma"]: r["linhas"] for r in quality.raw_code_profile(df).where("campo = 'classe'").collect()}
    assert got == {"nulo": 1, "sentinela": 1, "espacos": 1, "sufixo_decimal": 1, "digitos_5": 1, "outro": 1}


def test_study_release_drops_cached_tables(spark):
    from table_checks import data_dir
    from regiolq.model import Study

    st = Study.of(spark, data_dir("sf0.001"))
    assert st.cells.count() > 0 and st.cells.is_cached
    cells = st.cells
    st.release()
    assert not cells.is_cached
    assert Study.of(spark, data_dir("sf0.001")) is not st
