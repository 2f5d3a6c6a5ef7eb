"""Readers for raw establishment deliveries as delimited text files.

Two layouts arrive as files:

* ``ESTB{year}.txt``: ';'-separated, Latin-1, header with names such as
  ``Município`` and ``CNAE 2.0 Classe``;
* ``ESTB{year}.csv``: ','-separated, UTF-8, header ``ano, id_municipio,
  cnae_2, quantidade_vinculos_ativos``.

Every field is read as text (no type inference, so a blank never turns a
code column into floats). Columns are matched by name: files of one layout
may order their columns differently, so each distinct header is read as its
own scan and the scans are unioned by name. Every row keeps its source path
and the file's modification time as its delivery time.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Reader options of each layout, keyed by file extension.
LAYOUT_OPTIONS = {
    "txt": {"sep": ";", "encoding": "ISO-8859-1"},
    "csv": {"sep": ",", "encoding": "UTF-8"},
}

# Source headers of the semicolon layout and their column names.
TXT_HEADERS = {
    "municipio": "municipio",
    "cnae 2.0 classe": "cnae_classe",
    "cnae 2.0 subclasse": "cnae_subclasse",
    "qtd vinculos ativos": "qtd_vinculos_ativos",
    "natureza juridica": "natureza_juridica",
    "tamanho estabelecimento": "tamanho_estab",
    "tipo estab": "tipo_estab",
    "ind simples": "ind_simples",
    "cep estab": "cep",
    "bairros sp": "bairro",
}


def file_layout(name: str) -> str:
    """'txt' or 'csv' from a file name's extension (exact, case-sensitive);
    any other extension raises ``ValueError`` naming the file."""
    ext = name.rsplit(".", 1)[-1] if "." in name else ""
    if ext not in LAYOUT_OPTIONS:
        raise ValueError(f"unsupported delivery file extension: {name!r}")
    return ext


def column_name(header: str) -> str:
    """A source header as a column name: accents dropped, lower case, known
    semicolon-layout headers mapped, other non-alphanumerics as '_'."""
    plain = unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode().strip().lower()
    if plain in TXT_HEADERS:
        return TXT_HEADERS[plain]
    return "".join(ch if ch.isalnum() else "_" for ch in plain).strip("_")


def read_delivery_files(spark: SparkSession, paths: list[str]) -> dict[str, DataFrame]:
    """Read delivery files into one DataFrame per layout, all columns text,
    plus source_path and delivered_at (file modification time)."""
    by_layout: dict[str, list[str]] = {}
    for p in paths:
        by_layout.setdefault(file_layout(p.rsplit("/", 1)[-1]), []).append(p)
    out = {}
    for layout, files in by_layout.items():
        opts = LAYOUT_OPTIONS[layout]
        # Group files by header so a multi-file scan never applies one
        # file's header to another file's columns.
        groups: dict[tuple[str, ...], list[str]] = {}
        for f in files:
            header = spark.read.options(header=True, **opts).csv(f).columns
            groups.setdefault(tuple(header), []).append(f)
        parts = []
        for header, group in groups.items():
            # Declared schema: every column of this header as text.
            schema = StructType([StructField(h, StringType()) for h in header])
            df = spark.read.options(header=True, **opts).schema(schema).csv(group)
            df = df.select(
                F.col("_metadata.file_path").alias("source_path"),
                F.col("_metadata.file_modification_time").alias("delivered_at"),
                *[F.col(f"`{h}`").alias(column_name(h)) for h in header],
            )
            parts.append(df)
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p, allowMissingColumns=True)
        out[layout] = u
    return out


def read_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """A comma-separated UTF-8 dictionary (industry classes or a geographic
    level) with a header, every column as text, plus ``line_no``: an
    increasing number in file order, so "the first line of a key wins" can
    be decided after a parallel read."""
    df = spark.read.options(header=True, inferSchema=False, encoding="UTF-8").csv(path)
    # Ids grow with the partition index and with the position inside a
    # partition; the partitions of one file follow its byte offsets.
    return df.withColumn("line_no", F.monotonically_increasing_id())
