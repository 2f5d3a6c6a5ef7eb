"""Edge cases of the code-cleaning and rounding rules."""

import math

import pytest
from pyspark.sql import functions as F

from regiolq.functions import codes
from regiolq.operators import conform, dimensions


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {typ}")


def test_zero_pad_never_shortens_and_keeps_sign(spark):
    df = one_col(spark, ["1113", "123456", "-1", None, "01113", "", "-12345"])
    got = [r[0] for r in df.select(codes.zero_pad_code("c")).collect()]
    assert got == ["01113", "123456", "-0001", None, "01113", "00000", "-12345"]


def test_round_half_even_on_binary_values(spark):
    df = one_col(spark, [0.5625, 0.5015, 0.5035, 1.0005, 2.5e-4], "double")
    got = [r[0] for r in df.select(codes.round_half_even("c")).collect()]
    assert got == [0.562, 0.501, 0.503, 1.0, 0.0]


def test_non_finite_becomes_zero(spark):
    df = one_col(spark, [float("inf"), float("-inf"), float("nan"), None, 1.5], "double")
    got = [r[0] for r in df.select(codes.non_finite_to_zero("c")).collect()]
    assert got == [0.0, 0.0, 0.0, 0.0, 1.5]


def test_year_from_file_name(spark):
    df = one_col(spark, ["ESTB2019.txt", "estb2021.csv", "ESTB.txt", "x2019y.csv", None])
    got = [r[0] for r in df.select(codes.year_from_filename("c")).collect()]
    assert got == [2019, 2021, None, None, None]


def test_base_name_ignores_dotted_folders(spark):
    df = one_col(spark, ["raw.v1/ESTB2019.txt", "ESTB2019.txt", "a/b/c.csv"])
    got = [r[0] for r in df.select(codes.year_from_filename(codes.base_name("c")), codes.base_name("c")).collect()]
    assert got == [2019, 2019, None]


def test_float_suffix_repair_only_in_tagged_files(spark):
    df = spark.createDataFrame(
        [("1234.0", "estb2021.csv"), ("1234.0", "ESTB2020.csv"), ("10.05", "ESTB2021.csv")], "c string, f string"
    )
    got = [r[0] for r in df.select(codes.zero_pad_code(codes.float_suffix_repair("c", "f", "ESTB2021"))).collect()]
    assert got == ["01234", "1234.0", "00105"]


def test_sentinel_filter_keeps_nulls(spark):
    df = spark.createDataFrame([("000-1",), (None,), ("01113",), ("000-1 ",)], "cnae_classe string")
    got = sorted(r[0] or "" for r in conform.drop_sentinel(df).collect())
    assert got == ["", "000-1 ", "01113"]


def test_strip_leading_zeros(spark):
    df = one_col(spark, ["01", "10", "00", "7"])
    assert [r[0] for r in df.select(codes.strip_leading_zeros("c")).collect()] == ["1", "10", "0", "7"]


def test_parse_count(spark):
    df = one_col(spark, ["8.0", " 12 ", "x", None, "0"])
    assert [r[0] for r in df.select(codes.parse_count("c")).collect()] == [8, 12, 0, 0, 0]


def test_lq_label(spark):
    df = one_col(spark, [1.001, 1.0, 0.999, 0.0], "double")
    got = [r[0] for r in df.select(codes.lq_label("c")).collect()]
    assert got == ["especializada", "media", "baixa", "baixa"]


def test_section_numbers_in_binary_order_null_is_zero(spark):
    # Labels made up for the test; the accented capital sorts after 'Z'.
    d = spark.createDataFrame(
        [("1", "1", "a", "ÁGUA", 1), ("2", "2", "b", "AGRO", 2), ("3", "3", "c", "SAÚDE", 3), ("4", "4", "d", None, 4)],
        "classe string, divisao string, descricao_divisao string, descricao_secao string, line_no bigint",
    )
    got = {r["descricao_secao"]: r["secao"] for r in dimensions.industry_dimension(d).collect()}
    assert got == {"ÁGUA": 3, "AGRO": 1, "SAÚDE": 2, None: 0}


def test_first_dictionary_line_wins_across_partitions(spark):
    rows = [("01113", "01", "Lavouras", "Agro", 2), ("1113", "1", "Repetida", "Agro", 9)]
    rows += [(f"{20000 + i}", "20", "x", "Ind", 100 + i) for i in range(50)]
    d = spark.createDataFrame(
        rows, "classe string, divisao string, descricao_divisao string, descricao_secao string, line_no bigint"
    ).repartition(7)
    dim = {r["classe"]: r for r in dimensions.industry_dimension(d).collect()}
    assert dim["01113"]["descricao_divisao"] == "Lavouras"
    assert dim["01113"]["divisao"] == "1"
    assert len(dim) == 51


def test_layout_detection_names_unknown_columns():
    assert conform.detect_layout(["municipio", "cnae_classe", "x"]) == "txt"
    assert conform.detect_layout(["ano", "id_municipio", "cnae_2"]) == "csv"
    with pytest.raises(ValueError, match="foo"):
        conform.detect_layout(["foo", "cnae_classe"])


def test_clean_quotient_zero_divisor(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (3.0, 4.0)], "a double, b double")
    got = [r[0] for r in df.select(codes.clean_quotient(F.col("a"), F.col("b"))).collect()]
    assert got == [0.0, 0.0, 0.75]
    assert not any(math.isnan(v) for v in got)
