"""Geography and industry dimensions.

Geography is a snowflake: municipality -> microregion -> mesoregion -> state.
Keys become decimal text, so they compare with the establishment codes as
delivered. Industry is one flat table: class -> division -> section, built
from a dictionary that repeats some classes (the first line of a class wins).

All of these tables are bounded by the real world (thousands of regions,
hundreds of classes); they are built once per job and broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiolq.functions.codes import strip_leading_zeros, zero_pad_code
from regiolq.sizing import bounded_broadcast

# Most rows a dimension piece may hold and still be broadcast.
MAX_DIMENSION_ROWS = 2_000_000

# Years the warehouse year dimension covers.
FIRST_YEAR = 2007
LAST_YEAR = 2029


@dataclass(frozen=True)
class Geography:
    """The four geographic dimensions with text keys."""

    uf: DataFrame  # id_uf, uf
    mesorregiao: DataFrame  # id_mesorregiao, mesorregiao, id_uf
    microrregiao: DataFrame  # id_microrregiao, microrregiao, id_mesorregiao
    municipio: DataFrame  # id_municipio, nome, id_microrregiao

    def tables(self) -> dict[str, DataFrame]:
        """Warehouse names, parents first."""
        return {
            "dim_uf": self.uf,
            "dim_mesorregiao": self.mesorregiao,
            "dim_microrregiao": self.microrregiao,
            "dim_municipio": self.municipio,
        }


def _text(c: str) -> F.Column:
    return F.col(c).cast("string")


def geography_dimensions(
    geo_uf: DataFrame, geo_meso: DataFrame, geo_micro: DataFrame, geo_muni: DataFrame
) -> Geography:
    """Text keys; state, mesoregion and microregion labels renamed after
    their level; the municipality keeps ``nome``. Rows are kept as given,
    including ones whose parent does not exist."""
    return Geography(
        uf=geo_uf.select(_text("id_uf").alias("id_uf"), F.col("nome").alias("uf")),
        mesorregiao=geo_meso.select(
            _text("id_mesorregiao").alias("id_mesorregiao"),
            F.col("nome").alias("mesorregiao"),
            _text("id_uf").alias("id_uf"),
        ),
        microrregiao=geo_micro.select(
            _text("id_microrregiao").alias("id_microrregiao"),
            F.col("nome").alias("microrregiao"),
            _text("id_mesorregiao").alias("id_mesorregiao"),
        ),
        municipio=geo_muni.select(
            _text("id_municipio").alias("id_municipio"),
            F.col("nome"),
            _text("id_microrregiao").alias("id_microrregiao"),
        ),
    )


def geography_long(geo: Geography) -> DataFrame:
    """All four levels in one table: nivel, id, nome, parent_id."""
    return (
        geo.uf.select(F.lit("uf").alias("nivel"), F.col("id_uf").alias("id"), F.col("uf").alias("nome"),
                      F.lit(None).cast("string").alias("parent_id"))
        .unionByName(geo.mesorregiao.select(F.lit("mesorregiao").alias("nivel"), F.col("id_mesorregiao").alias("id"),
                                            F.col("mesorregiao").alias("nome"), F.col("id_uf").alias("parent_id")))
        .unionByName(geo.microrregiao.select(F.lit("microrregiao").alias("nivel"),
                                             F.col("id_microrregiao").alias("id"),
                                             F.col("microrregiao").alias("nome"),
                                             F.col("id_mesorregiao").alias("parent_id")))
        .unionByName(geo.municipio.select(F.lit("municipio").alias("nivel"), F.col("id_municipio").alias("id"),
                                          F.col("nome"), F.col("id_microrregiao").alias("parent_id")))
    )


# Region level -> (key column, label column in the serving tables).
GEO_LEVELS = {
    "muni": ("id_municipio", "municipio"),
    "micro": ("id_microrregiao", "microrregiao"),
    "meso": ("id_mesorregiao", "mesorregiao"),
}


def region_chain(geo: Geography, level: str) -> DataFrame:
    """Each region of ``level`` with the ids and names of itself and every
    ancestor up to the state; regions whose chain breaks are dropped.

    Columns (muni level): id_municipio, municipio, id_microrregiao,
    microrregiao, id_mesorregiao, mesorregiao, id_uf, uf.
    """
    chain = geo.mesorregiao.join(bounded_broadcast(geo.uf, MAX_DIMENSION_ROWS, "states"), "id_uf")
    if level == "meso":
        return chain
    chain = geo.microrregiao.join(bounded_broadcast(chain, MAX_DIMENSION_ROWS, "mesoregions"), "id_mesorregiao")
    if level == "micro":
        return chain
    muni = geo.municipio.withColumnRenamed("nome", "municipio")
    return muni.join(bounded_broadcast(chain, MAX_DIMENSION_ROWS, "microregions"), "id_microrregiao")


def industry_dimension(dictionary: DataFrame) -> DataFrame:
    """One row per class: classe, divisao, descricao_divisao, secao,
    descricao_secao.

    * The class key is the trimmed code zero-padded to 5 characters.
    * The line with the smallest ``line_no`` of a key wins (the file order).
    * ``divisao`` loses its leading zeros, so it compares with the division
      number of the facts as text.
    * ``secao`` numbers the distinct non-null section labels from 1 in binary
      code-point order ('Z' sorts before 'Á'); a null label gets 0.
    """
    kept = (
        dictionary.withColumn("classe", zero_pad_code(F.trim("classe")))
        .groupBy("classe")
        .agg(F.min_by(F.struct("divisao", "descricao_divisao", "descricao_secao"), "line_no").alias("k"))
        .select(
            "classe",
            strip_leading_zeros(F.trim("k.divisao")).alias("divisao"),
            F.col("k.descricao_divisao").alias("descricao_divisao"),
            F.col("k.descricao_secao").alias("descricao_secao"),
        )
    )
    # The distinct section labels are a few dozen rows, so one ordered window
    # over them is cheap; they are joined back by broadcast.
    labels = (
        kept.where(F.col("descricao_secao").isNotNull())
        .select("descricao_secao")
        .distinct()
        .withColumn("secao", F.dense_rank().over(Window.orderBy("descricao_secao")).cast("int"))
    )
    labels = bounded_broadcast(labels, MAX_DIMENSION_ROWS, "section labels")
    return kept.join(labels, "descricao_secao", "left").select(
        "classe",
        "divisao",
        "descricao_divisao",
        F.coalesce("secao", F.lit(0)).cast("int").alias("secao"),
        "descricao_secao",
    )


def dictionary_duplicates(dictionary: DataFrame) -> DataFrame:
    """Every line of a class key that occurs on two or more lines, with
    ``mantida`` true for the line that wins (smallest ``line_no``)."""
    key = zero_pad_code(F.trim("classe"))
    w = Window.partitionBy("classe")
    d = dictionary.select(
        key.alias("classe"), "line_no", "divisao", "descricao_divisao", "descricao_secao"
    )
    return (
        d.withColumn("_lines", F.count(F.lit(1)).over(w))
        .withColumn("_first", F.min("line_no").over(w))
        .where(F.col("_lines") > 1)
        .select(
            "classe",
            "line_no",
            (F.col("line_no") == F.col("_first")).alias("mantida"),
            "divisao",
            "descricao_divisao",
            "descricao_secao",
        )
    )


def sector_lookup(industry: DataFrame) -> DataFrame:
    """Distinct label lookups for both sector levels:
    nivel, codigo, descricao, secao, descricao_secao."""
    secao = industry.select(
        F.lit("secao").alias("nivel"),
        F.col("secao").cast("string").alias("codigo"),
        F.col("descricao_secao").alias("descricao"),
        "secao",
        "descricao_secao",
    )
    divisao = industry.select(
        F.lit("divisao").alias("nivel"),
        F.col("divisao").alias("codigo"),
        F.col("descricao_divisao").alias("descricao"),
        "secao",
        "descricao_secao",
    )
    return secao.unionByName(divisao).distinct()


def year_dimension(spark: SparkSession, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """ano and its sequential id_ano, starting at 1."""
    return spark.range(first, last + 1).select(
        F.col("id").cast("int").alias("ano"), (F.col("id") - first + 1).cast("int").alias("id_ano")
    )


# Equivalent DuckDB SQL for the dimensions.
GEOGRAPHY_CTE = r"""
dim_uf AS (SELECT CAST(id_uf AS VARCHAR) AS id_uf, nome AS uf FROM geo_uf),
dim_mesorregiao AS (
    SELECT CAST(id_mesorregiao AS VARCHAR) AS id_mesorregiao, nome AS mesorregiao, CAST(id_uf AS VARCHAR) AS id_uf
    FROM geo_mesorregiao
),
dim_microrregiao AS (
    SELECT CAST(id_microrregiao AS VARCHAR) AS id_microrregiao, nome AS microrregiao,
           CAST(id_mesorregiao AS VARCHAR) AS id_mesorregiao
    FROM geo_microrregiao
),
dim_municipio AS (
    SELECT CAST(id_municipio AS VARCHAR) AS id_municipio, nome, CAST(id_microrregiao AS VARCHAR) AS id_microrregiao
    FROM geo_municipio
),
chain_meso AS (SELECT * FROM dim_mesorregiao JOIN dim_uf USING (id_uf)),
chain_micro AS (SELECT * FROM dim_microrregiao JOIN chain_meso USING (id_mesorregiao)),
chain_muni AS (
    SELECT m.id_municipio, m.nome AS municipio, c.*
    FROM dim_municipio m JOIN chain_micro c USING (id_microrregiao)
)"""

GEOGRAPHY_DIMENSIONS_SQL = (
    "WITH"
    + GEOGRAPHY_CTE
    + r"""
SELECT 'uf' AS nivel, id_uf AS id, uf AS nome, CAST(NULL AS VARCHAR) AS parent_id FROM dim_uf
UNION ALL SELECT 'mesorregiao', id_mesorregiao, mesorregiao, id_uf FROM dim_mesorregiao
UNION ALL SELECT 'microrregiao', id_microrregiao, microrregiao, id_mesorregiao FROM dim_microrregiao
UNION ALL SELECT 'municipio', id_municipio, nome, id_microrregiao FROM dim_municipio"""
)

_KEY_SQL = (
    "CASE WHEN starts_with(trim(classe), '-') "
    "THEN '-' || lpad(substr(trim(classe), 2), CAST(greatest(length(trim(classe)) - 1, 4) AS INTEGER), '0') "
    "ELSE lpad(trim(classe), CAST(greatest(length(trim(classe)), 5) AS INTEGER), '0') END"
)

INDUSTRY_CTE = (
    r"""
dict_keyed AS (
    SELECT """
    + _KEY_SQL
    + r""" AS classe, divisao, descricao_divisao, descricao_secao, line_no
    FROM cnae_dictionary
),
dict_kept AS (
    SELECT * FROM dict_keyed
    QUALIFY row_number() OVER (PARTITION BY classe ORDER BY line_no) = 1
),
section_numbers AS (
    SELECT descricao_secao, CAST(dense_rank() OVER (ORDER BY descricao_secao) AS INTEGER) AS secao
    FROM (SELECT DISTINCT descricao_secao FROM dict_kept WHERE descricao_secao IS NOT NULL)
),
dim_cnae AS (
    SELECT k.classe, regexp_replace(trim(k.divisao), '^0+(.)', '\1') AS divisao, k.descricao_divisao,
           CAST(coalesce(s.secao, 0) AS INTEGER) AS secao, k.descricao_secao
    FROM dict_kept k LEFT JOIN section_numbers s USING (descricao_secao)
)"""
)

INDUSTRY_DIMENSION_SQL = "WITH" + INDUSTRY_CTE + "\nSELECT * FROM dim_cnae"

DICTIONARY_DUPLICATES_SQL = (
    "WITH"
    + INDUSTRY_CTE
    + r"""
SELECT classe, line_no, line_no = min(line_no) OVER (PARTITION BY classe) AS mantida,
       divisao, descricao_divisao, descricao_secao
FROM dict_keyed
QUALIFY count(*) OVER (PARTITION BY classe) > 1"""
)

SECTOR_LOOKUP_SQL = (
    "WITH"
    + INDUSTRY_CTE
    + r"""
SELECT DISTINCT 'secao' AS nivel, CAST(secao AS VARCHAR) AS codigo, descricao_secao AS descricao, secao, descricao_secao
FROM dim_cnae
UNION
SELECT DISTINCT 'divisao', divisao, descricao_divisao, secao, descricao_secao FROM dim_cnae"""
)
