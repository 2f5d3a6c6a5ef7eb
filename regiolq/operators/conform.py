"""Conforming establishment rows of both delivery layouts.

Both layouts become ``ano int, id_municipio string, classe string`` (plus the
file name and the active-job count for the jobs that need them). Codes are
read as text and cleaned with built-in expressions:

* the semicolon layout takes its year from the file name, keeps the
  municipality text whole and drops rows whose class is the sentinel;
* the comma layout takes its ``ano`` column, keeps the first 6 characters of
  the 7-digit municipality code, and in the file written through a float
  column removes every '.0' from the class before padding.

Rows are never deduplicated: identical rows are distinct establishments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolq.functions.codes import (
    CLASS_SENTINEL,
    code_prefix,
    float_suffix_repair,
    parse_count,
    year_from_filename,
    zero_pad_code,
)
from regiolq.sources import tables as T

# The delivery whose class and job columns went through a float type.
FLOAT_SUFFIX_TAG = "ESTB2021"

# Column names that identify each layout.
LAYOUT_COLUMNS = {
    "txt": (T.TXT_MUNICIPIO, T.TXT_CLASSE),
    "csv": (T.CSV_ANO, T.CSV_MUNICIPIO, T.CSV_CLASSE),
}

CONFORMED_COLUMNS = ("ano", "id_municipio", "classe")


def drop_sentinel(rows: DataFrame, column: str = T.TXT_CLASSE) -> DataFrame:
    """Drop rows whose class is exactly the sentinel text; nulls stay."""
    return rows.where(~F.col(column).eqNullSafe(F.lit(CLASS_SENTINEL)))


def _file_year(rows: DataFrame) -> F.Column:
    """The year in the file name: taken from the delivery manifest when the
    rows carry it, else parsed from the name."""
    return F.col("ano_arquivo") if "ano_arquivo" in rows.columns else year_from_filename("file_name")


def conform_txt(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Semicolon layout -> file_name, ano, id_municipio, classe, empregos
    (and the ``keep`` columns)."""
    return drop_sentinel(rows).select(
        *keep,
        "file_name",
        _file_year(rows).alias("ano"),
        F.trim(T.TXT_MUNICIPIO).alias("id_municipio"),
        zero_pad_code(F.trim(T.TXT_CLASSE)).alias("classe"),
        parse_count(T.TXT_JOBS).alias("empregos"),
    )


def conform_csv(rows: DataFrame, repair_tag: str = FLOAT_SUFFIX_TAG, keep: tuple[str, ...] = ()) -> DataFrame:
    """Comma layout -> file_name, ano, id_municipio, classe, empregos (and
    the ``keep`` columns)."""
    classe = float_suffix_repair(F.trim(T.CSV_CLASSE), "file_name", repair_tag)
    return rows.select(
        *keep,
        "file_name",
        F.trim(T.CSV_ANO).try_cast("int").alias("ano"),
        code_prefix(F.trim(T.CSV_MUNICIPIO)).alias("id_municipio"),
        zero_pad_code(classe).alias("classe"),
        parse_count(T.CSV_JOBS).alias("empregos"),
    )


def annotate_txt(rows: DataFrame) -> DataFrame:
    """Semicolon rows, sentinel rows included, with the conformed codes and
    the raw texts: file_name, ano, id_municipio, classe, municipio_bruto,
    classe_bruta, sentinela."""
    return rows.select(
        "file_name",
        _file_year(rows).alias("ano"),
        F.trim(T.TXT_MUNICIPIO).alias("id_municipio"),
        zero_pad_code(F.trim(T.TXT_CLASSE)).alias("classe"),
        F.col(T.TXT_MUNICIPIO).alias("municipio_bruto"),
        F.col(T.TXT_CLASSE).alias("classe_bruta"),
        F.col(T.TXT_CLASSE).eqNullSafe(F.lit(CLASS_SENTINEL)).alias("sentinela"),
    )


def annotate_csv(rows: DataFrame, repair_tag: str = FLOAT_SUFFIX_TAG) -> DataFrame:
    """Comma rows with the conformed codes and the raw texts (as
    ``annotate_txt``; the layout has no sentinel)."""
    return rows.select(
        "file_name",
        F.trim(T.CSV_ANO).try_cast("int").alias("ano"),
        code_prefix(F.trim(T.CSV_MUNICIPIO)).alias("id_municipio"),
        zero_pad_code(float_suffix_repair(F.trim(T.CSV_CLASSE), "file_name", repair_tag)).alias("classe"),
        F.col(T.CSV_MUNICIPIO).alias("municipio_bruto"),
        F.col(T.CSV_CLASSE).alias("classe_bruta"),
        F.lit(False).alias("sentinela"),
    )


def detect_layout(columns: list[str]) -> str:
    """Name the layout whose identifying columns are all present.

    Raises ``ValueError`` naming the columns that are missing and those that
    are unknown when no layout matches.
    """
    present = set(columns)
    missing = {layout: [c for c in needed if c not in present] for layout, needed in LAYOUT_COLUMNS.items()}
    layout = min(missing, key=lambda x: len(missing[x]) / len(LAYOUT_COLUMNS[x]))
    if missing[layout]:
        known = {*LAYOUT_COLUMNS["txt"], *LAYOUT_COLUMNS["csv"], T.TXT_JOBS, T.CSV_JOBS, *T.TXT_OTHERS, "source_path", "delivered_at", "file_name"}
        raise ValueError(f"unknown establishment layout: no column {missing[layout]}; unrecognised columns: {sorted(present - known)}")
    return layout


def conform_layout(rows: DataFrame, repair_tag: str = FLOAT_SUFFIX_TAG) -> DataFrame:
    """Conform rows of either layout, chosen by their column names."""
    layout = detect_layout(rows.columns)
    return conform_txt(rows) if layout == "txt" else conform_csv(rows, repair_tag)


def pad_sql(expr: str) -> str:
    """The zero-padding rule of ``zero_pad_code`` as a DuckDB expression."""
    return (
        f"CASE WHEN ({expr}) IS NULL THEN NULL "
        f"WHEN starts_with({expr}, '-') THEN '-' || lpad(substr({expr}, 2), CAST(greatest(length({expr}) - 1, 4) AS INTEGER), '0') "
        f"ELSE lpad({expr}, CAST(greatest(length({expr}), 5) AS INTEGER), '0') END"
    )


# Equivalent DuckDB SQL: the current rows of both layouts,
# conformed. Follows the deliveries CTE.
CONFORMED_CTE = (
    r"""
txt_current AS (
    SELECT c.file_name, t.municipio, t.cnae_classe, t.qtd_vinculos_ativos AS jobs
    FROM estb_txt t JOIN current_deliveries c USING (source_path, delivered_at)
    WHERE c.layout = 'txt'
),
csv_current AS (
    SELECT c.file_name, t.ano, t.id_municipio, t.cnae_2,
           CASE WHEN upper(c.file_name) LIKE '%ESTB2021%' THEN replace(trim(t.cnae_2), '.0', '')
                ELSE trim(t.cnae_2) END AS cls,
           t.quantidade_vinculos_ativos AS jobs
    FROM estb_csv t JOIN current_deliveries c USING (source_path, delivered_at)
    WHERE c.layout = 'csv'
),
conformed AS (
    SELECT file_name,
           TRY_CAST(NULLIF(regexp_extract(file_name, '(\d{4})\.[^.]*$', 1), '') AS INTEGER) AS ano,
           trim(municipio) AS id_municipio,
           """
    + pad_sql("trim(cnae_classe)")
    + r""" AS classe,
           jobs
    FROM txt_current
    WHERE cnae_classe IS DISTINCT FROM '000-1'
    UNION ALL
    SELECT file_name, TRY_CAST(trim(ano) AS INTEGER) AS ano, substr(trim(id_municipio), 1, 6) AS id_municipio,
           """
    + pad_sql("cls")
    + r""" AS classe,
           jobs
    FROM csv_current
)"""
)

# Equivalent DuckDB SQL: counted raw rows, sentinel rows included,
# with conformed codes and raw texts. Follows the conformed CTE.
ANNOTATED_CTE = (
    r"""
annotated AS (
    SELECT file_name,
           TRY_CAST(NULLIF(regexp_extract(file_name, '(\d{4})\.[^.]*$', 1), '') AS INTEGER) AS ano,
           trim(municipio) AS id_municipio, """
    + pad_sql("trim(cnae_classe)")
    + r""" AS classe,
           municipio AS municipio_bruto, cnae_classe AS classe_bruta,
           cnae_classe IS NOT DISTINCT FROM '000-1' AS sentinela
    FROM txt_current
    UNION ALL
    SELECT file_name, TRY_CAST(trim(ano) AS INTEGER), substr(trim(id_municipio), 1, 6), """
    + pad_sql("cls")
    + r""",
           id_municipio, cnae_2, false
    FROM csv_current
)"""
)
