"""Readers for the delivered tables.

The establishment deliveries and the dictionaries arrive as one columnar
table each in a folder; every reader takes that folder as an argument and
selects only the columns the job needs, so Catalyst prunes the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Table names inside a data folder.
ESTB_TXT = "estb_txt"
ESTB_CSV = "estb_csv"
GEO_UF = "geo_uf"
GEO_MESORREGIAO = "geo_mesorregiao"
GEO_MICRORREGIAO = "geo_microrregiao"
GEO_MUNICIPIO = "geo_municipio"
CNAE_DICTIONARY = "cnae_dictionary"

ALL_TABLES = (
    ESTB_TXT,
    ESTB_CSV,
    GEO_UF,
    GEO_MESORREGIAO,
    GEO_MICRORREGIAO,
    GEO_MUNICIPIO,
    CNAE_DICTIONARY,
)

# Raw column names of the two establishment layouts.
TXT_MUNICIPIO = "municipio"
TXT_CLASSE = "cnae_classe"
TXT_JOBS = "qtd_vinculos_ativos"
CSV_ANO = "ano"
CSV_MUNICIPIO = "id_municipio"
CSV_CLASSE = "cnae_2"
CSV_JOBS = "quantidade_vinculos_ativos"
# Columns of the semicolon layout that no job needs.
TXT_OTHERS = ("cnae_subclasse", "natureza_juridica", "tamanho_estab", "tipo_estab", "ind_simples", "cep", "bairro")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy handles on the tables of one data folder.

    ``state`` names the state of the files. Spark takes equal plans for the
    same data and would answer from what it has cached before a file arrived;
    a condition that is always true but names the state keeps them apart."""

    def __init__(self, spark: SparkSession, base_dir: str, state: str = ""):
        self.spark = spark
        self.base_dir = base_dir
        self.state = state

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return read_table(self.spark, self.base_dir, name).where(F.lit(self.state).isNotNull())
        raise AttributeError(name)
