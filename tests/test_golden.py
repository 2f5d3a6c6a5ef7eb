"""A two-year case small enough to check every quotient by hand.

Geography, dictionary and establishment rows are made up for the test;
expected values come from the quotient formula in exact fractions.
"""

import datetime as dt
import os
import tempfile

import pytest

from regiolq import catalog

TXT_COLS = (
    "source_path string, delivered_at timestamp, municipio string, cnae_classe string, cnae_subclasse string, "
    "qtd_vinculos_ativos string, natureza_juridica string, tamanho_estab string, tipo_estab string, "
    "ind_simples string, cep string, bairro string"
)
CSV_COLS = (
    "source_path string, delivered_at timestamp, ano string, id_municipio string, cnae_2 string, "
    "quantidade_vinculos_ativos string"
)

# (municipio, class, copies) of the 2019 semicolon file; the last three rows
# are a sentinel, an unknown municipality and an unknown class.
TXT_2019 = [
    ("110001", "01113", 1), ("110001", "10112", 2), ("110001", "11119", 1), ("110002", "01113", 2),
    ("110003", "10112", 1), ("110003", "11119", 1), ("110004", "01113", 1), ("110004", "10112", 1),
    ("120001", "01113", 4), ("120001", "10112", 2), ("120001", "11119", 2),
    ("110001", "000-1", 1), ("999999", "01113", 1), ("110001", "99999", 1),
]
CSV_2021 = [
    ("2021", "1100015", "1113.0"), ("2021", "1100015", "10112.0"), ("2021", "1200013", "10112.0"),
    ("2021", "1200013", "11119.0"), ("2021", "1200013", None),
]

# nivel -> ano -> region -> {(nivel_setor, setor): (national, state)}
EXPECTED = {
    "muni": {
        2019: {
            "110001": {("secao", 1): (0.562, 0.625), ("secao", 2): (1.35, 1.25), ("divisao", 1): (0.562, 0.625),
                       ("divisao", 10): (1.5, 1.25), ("divisao", 11): (1.125, 1.25)},
            "110002": {("secao", 1): (2.25, 2.5), ("divisao", 1): (2.25, 2.5)},
            "110003": {("secao", 2): (1.8, 1.667), ("divisao", 10): (1.5, 1.25), ("divisao", 11): (2.25, 2.5)},
            "110004": {("secao", 1): (1.125, 1.25), ("secao", 2): (0.9, 0.833), ("divisao", 1): (1.125, 1.25),
                       ("divisao", 10): (1.5, 1.25)},
            "120001": {("secao", 1): (1.125, 1.0), ("secao", 2): (0.9, 1.0), ("divisao", 1): (1.125, 1.0),
                       ("divisao", 10): (0.75, 1.0), ("divisao", 11): (1.125, 1.0)},
        },
        2021: {
            "110001": {("secao", 1): (2.0, 1.0), ("secao", 2): (0.667, 1.0), ("divisao", 1): (2.0, 1.0),
                       ("divisao", 10): (1.0, 1.0)},
            "120001": {("secao", 2): (1.333, 1.0), ("divisao", 10): (1.0, 1.0), ("divisao", 11): (2.0, 1.0)},
        },
    },
    "micro": {
        2019: {
            "11001": {("secao", 1): (1.125, 1.25), ("secao", 2): (0.9, 0.833), ("divisao", 1): (1.125, 1.25),
                      ("divisao", 10): (1.0, 0.833), ("divisao", 11): (0.75, 0.833)},
            "11002": {("secao", 2): (1.8, 1.667), ("divisao", 10): (1.5, 1.25), ("divisao", 11): (2.25, 2.5)},
            "11003": {("secao", 1): (1.125, 1.25), ("secao", 2): (0.9, 0.833), ("divisao", 1): (1.125, 1.25),
                      ("divisao", 10): (1.5, 1.25)},
            "12001": {("secao", 1): (1.125, 1.0), ("secao", 2): (0.9, 1.0), ("divisao", 1): (1.125, 1.0),
                      ("divisao", 10): (0.75, 1.0), ("divisao", 11): (1.125, 1.0)},
        },
        2021: {
            "11001": {("secao", 1): (2.0, 1.0), ("secao", 2): (0.667, 1.0), ("divisao", 1): (2.0, 1.0),
                      ("divisao", 10): (1.0, 1.0)},
            "12001": {("secao", 2): (1.333, 1.0), ("divisao", 10): (1.0, 1.0), ("divisao", 11): (2.0, 1.0)},
        },
    },
    "meso": {
        2019: {
            "1101": {("secao", 1): (0.844, 0.938), ("secao", 2): (1.125, 1.042), ("divisao", 1): (0.844, 0.938),
                     ("divisao", 10): (1.125, 0.938), ("divisao", 11): (1.125, 1.25)},
            "1102": {("secao", 1): (1.125, 1.25), ("secao", 2): (0.9, 0.833), ("divisao", 1): (1.125, 1.25),
                     ("divisao", 10): (1.5, 1.25)},
            "1201": {("secao", 1): (1.125, 1.0), ("secao", 2): (0.9, 1.0), ("divisao", 1): (1.125, 1.0),
                     ("divisao", 10): (0.75, 1.0), ("divisao", 11): (1.125, 1.0)},
        },
        2021: {
            "1101": {("secao", 1): (2.0, 1.0), ("secao", 2): (0.667, 1.0), ("divisao", 1): (2.0, 1.0),
                     ("divisao", 10): (1.0, 1.0)},
            "1201": {("secao", 2): (1.333, 1.0), ("divisao", 10): (1.0, 1.0), ("divisao", 11): (2.0, 1.0)},
        },
    },
}


@pytest.fixture(scope="module")
def golden_dir(spark):
    d = tempfile.mkdtemp(prefix="regiolq-golden-")
    t19 = dt.datetime(2020, 10, 1)
    t21 = dt.datetime(2022, 9, 1)
    txt = [
        ("entregas/raw.v1/ESTB2019.txt", t19, m, c, None, "1", None, None, None, None, None, None)
        for m, c, k in TXT_2019 for _ in range(k)
    ]
    spark.createDataFrame(txt, TXT_COLS).write.parquet(os.path.join(d, "estb_txt.parquet"))
    csv = [("entregas/ESTB2021.csv", t21, a, m, c, "2.0") for a, m, c in CSV_2021]
    spark.createDataFrame(csv, CSV_COLS).write.parquet(os.path.join(d, "estb_csv.parquet"))
    spark.createDataFrame([(11, "RO"), (12, "AC")], "id_uf bigint, nome string").write.parquet(
        os.path.join(d, "geo_uf.parquet"))
    spark.createDataFrame([(1101, "M1", 11), (1102, "M2", 11), (1201, "M3", 12)],
                          "id_mesorregiao bigint, nome string, id_uf bigint").write.parquet(
        os.path.join(d, "geo_mesorregiao.parquet"))
    spark.createDataFrame([(11001, "m1", 1101), (11002, "m2", 1101), (11003, "m3", 1102), (12001, "m4", 1201)],
                          "id_microrregiao bigint, nome string, id_mesorregiao bigint").write.parquet(
        os.path.join(d, "geo_microrregiao.parquet"))
    spark.createDataFrame(
        [(110001, "A", 11001), (110002, "B", 11001), (110003, "C", 11002), (110004, "D", 11003),
         (120001, "E", 12001)], "id_municipio bigint, nome string, id_microrregiao bigint").write.parquet(
        os.path.join(d, "geo_municipio.parquet"))
    spark.createDataFrame(
        [("10112", "x", "101", "10", "Alimentos", "Indústria", 2), ("01113", "x", "011", "01", "Lavouras",
                                                                   "Agropecuária", 3),
         ("01113", "x", "011", "01", "Repetida", "Agropecuária", 4), ("11119", "x", "111", "11", "Bebidas",
                                                                      "Indústria", 5),
         ("36006", "x", "360", "36", "Captação", "Água", 6)],
        "classe string, descricao_classe string, grupo string, divisao string, descricao_divisao string, "
        "descricao_secao string, line_no bigint").write.parquet(os.path.join(d, "cnae_dictionary.parquet"))
    return d


def test_all_six_facts(spark, golden_dir):
    rows = catalog.lq_all_levels(spark, golden_dir).collect()
    got = {}
    for r in rows:
        got.setdefault(r["nivel_geo"], {}).setdefault(r["ano"], {}).setdefault(r["id_regiao"], {})[
            (r["nivel_setor"], r["setor"])] = (r["indice_nac"], r["indice_est"])
    assert got == EXPECTED


def test_industry_dimension(spark, golden_dir):
    dim = {r["classe"]: r for r in catalog.industry_dimension(spark, golden_dir).collect()}
    assert len(dim) == 4
    assert dim["01113"]["descricao_divisao"] == "Lavouras" and dim["01113"]["divisao"] == "1"
    assert {r["descricao_secao"]: r["secao"] for r in dim.values()} == {"Agropecuária": 1, "Indústria": 2, "Água": 3}


def test_join_loss(spark, golden_dir):
    got = {r["ano"]: tuple(r)[1:] for r in catalog.join_loss_audit(spark, golden_dir).collect()}
    assert got == {2019: (20, 18, 2, 10.0), 2021: (5, 4, 1, 20.0)}


def test_rejected_rows_reasons(spark, golden_dir):
    got = sorted((r["municipio_bruto"], r["classe_bruta"], r["motivo"])
                 for r in catalog.rejected_rows_report(spark, golden_dir).collect())
    assert got == [("110001", "000-1", "sentinel"), ("110001", "99999", "classe_desconhecida"),
                   ("1200013", None, "classe_nula"), ("999999", "01113", "municipio_desconhecido")]


def test_views_label_every_fact_row(spark, golden_dir):
    v = catalog.view_division_municipality(spark, golden_dir)
    assert v.count() == catalog.lq_division_municipality(spark, golden_dir).count()
    row = v.where("id_municipio = '110002' AND ano = 2019").collect()[0]
    assert (row["municipio"], row["uf"], row["divisao"], row["descricao_secao"]) == ("B", "RO", "1", "Agropecuária")


def test_weighted_equals_count_when_every_row_has_one_job(spark, golden_dir):
    # Every 2019 row carries one job, so the job-weighted quotients equal the counted ones.
    w = {(r[0], r[1], r[2]): (r[3], r[4]) for r in catalog.lq_weighted(spark, golden_dir).collect() if r[0] == 2019}
    c = {(r[0], r[1], r[2]): (r[3], r[4]) for r in catalog.lq_section_municipality(spark, golden_dir).collect()
         if r[0] == 2019}
    assert w == c


def test_quotient_laws(spark, golden_dir):
    for r in catalog.lq_consistency_check(spark, golden_dir).collect():
        assert r["max_desvio_share"] < 1e-9 and r["max_desvio_media"] < 1e-9


def test_raw_text_files_give_the_golden_facts(spark, golden_dir):
    from regiolq.model import Study
    from regiolq.sources.text_files import read_delivery_files

    # The golden deliveries written as raw files (made up for the test).
    raw_dir = tempfile.mkdtemp(prefix="regiolq-raw-")
    txt = os.path.join(raw_dir, "ESTB2019.txt")
    with open(txt, "w", encoding="latin-1") as f:
        f.write("CNAE 2.0 Classe;Município;Qtd Vínculos Ativos\n")
        for m, c, k in TXT_2019:
            f.write(f"{c};{m};1\n" * k)
    csv = os.path.join(raw_dir, "ESTB2021.csv")
    with open(csv, "w", encoding="utf-8") as f:
        f.write("ano,id_municipio,cnae_2,quantidade_vinculos_ativos\n")
        for a, m, c in CSV_2021:
            f.write(f"{a},{m},{c or ''},2.0\n")
    layouts = read_delivery_files(spark, [txt, csv])
    st = Study(spark, golden_dir, raw=layouts)
    got = {}
    for r in st.all_levels.collect():
        got.setdefault(r["nivel_geo"], {}).setdefault(r["ano"], {}).setdefault(r["id_regiao"], {})[
            (r["nivel_setor"], r["setor"])] = (r["indice_nac"], r["indice_est"])
    assert got == EXPECTED
