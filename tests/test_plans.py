"""Plan shape: dimensions are broadcast, core plans stay in the JVM, scans
read only what they need, and year filters prune partitions."""

import io
from contextlib import redirect_stdout

from table_checks import data_dir
from regiolq import catalog


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_core_queries_broadcast_dimensions_and_use_no_python(spark):
    for q in (catalog.snowflake_enrich, catalog.cell_counts, catalog.view_division_municipality,
              catalog.join_loss_audit):
        p = plan_text(q(spark, data_dir("sf0.001")))
        assert "BroadcastHashJoin" in p
        assert "SortMergeJoin" not in p
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF"):
            assert python_node not in p


def test_raw_scan_reads_only_the_needed_columns(spark):
    p = plan_text(catalog.establishment_conform(spark, data_dir("sf0.001")))
    scans = [line for line in p.splitlines() if line.strip().startswith("ReadSchema") and "cnae_classe" in line]
    assert scans
    for line in scans:
        assert "bairro" not in line and "cep" not in line and "natureza_juridica" not in line


def test_quotients_count_by_division_not_class(spark):
    """Made-up rows: two classes of one division in one municipality must meet
    in one row before anything is shuffled, and unknown classes must not count."""
    from regiolq.operators import enrich

    rows = [("2019", "1", "10111")] * 2 + [("2019", "1", "10112"), ("2019", "1", "99999"), ("2019", "9", "10111"), (None, "1", "20001")]
    conformed = spark.createDataFrame(rows, "ano string, id_municipio string, classe string")
    chain = spark.createDataFrame([("1", "11", "111", "35")], "id_municipio string, id_microrregiao string, id_mesorregiao string, id_uf string")
    industry = spark.createDataFrame([("10111", "10", "3"), ("10112", "10", "3"), ("20001", "20", "3")], "classe string, divisao string, secao string")
    got = enrich.sector_cells(conformed, chain, industry).select("ano", "id_uf", "id_municipio", "divisao", "secao", "n").collect()
    assert sorted(map(tuple, got), key=str) == [("2019", "35", "1", "10", "3", 3), (None, "35", "1", "20", "3", 1)]


def test_one_count_gives_quotients_and_losses(spark):
    """Made-up rows: an unknown class, an unknown municipality and a null one stay in the counts, marked."""
    from regiolq.operators import enrich, quality

    conformed = spark.createDataFrame([(2019, "1", "10111")] * 2 + [(2019, "1", "99999"), (2019, "9", "10111"), (2020, None, "10111")], "ano int, id_municipio string, classe string")
    chain = spark.createDataFrame([("1", "11", "111", "35")], "id_municipio string, id_microrregiao string, id_mesorregiao string, id_uf string")
    industry = spark.createDataFrame([("10111", "10", None)], "classe string, divisao string, secao string")
    cells = enrich.judged_cells(conformed, chain, industry)
    assert [(r.ano, r.id_uf, r.divisao, r.n) for r in cells.where("completa").collect()] == [(2019, "35", "10", 2)]
    assert sorted(map(tuple, quality.yearly_losses(cells).collect())) == [(2019, 4, 2, 2, 50.0), (2020, 1, 0, 1, 100.0)]
