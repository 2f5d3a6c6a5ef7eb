"""Laws the quotients obey, checked on derived copies of the small tables,
and the padding rule checked on generated codes."""

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from table_checks import data_dir
from regiolq import catalog
from regiolq.functions.codes import zero_pad_code
from regiolq.sources.tables import ALL_TABLES, ESTB_CSV, ESTB_TXT

SCALE = "sf0.001"


def copy_tables(spark, transform):
    """A folder with every table of the small scale, the two establishment
    tables passed through ``transform``."""
    d = tempfile.mkdtemp(prefix="regiolq-law-")
    for t in ALL_TABLES:
        df = spark.read.parquet(os.path.join(data_dir(SCALE), f"{t}.parquet"))
        if t in (ESTB_TXT, ESTB_CSV):
            df = transform(df)
        df.write.parquet(os.path.join(d, f"{t}.parquet"))
    return d


def facts(spark, folder):
    return sorted(map(tuple, catalog.lq_all_levels(spark, folder).collect()), key=repr)


def test_doubling_every_row_changes_no_quotient(spark):
    doubled = copy_tables(spark, lambda df: df.unionByName(df))
    assert facts(spark, doubled) == facts(spark, data_dir(SCALE))


def test_a_year_changes_no_other_year(spark):
    # Dropping one year's deliveries leaves every other year's facts as they were.
    years = sorted(r[0] for r in catalog.delivery_manifest(spark, data_dir(SCALE)).select("ano").distinct().collect())
    gone = years[len(years) // 2]
    fewer = copy_tables(spark, lambda df: df.where(~F.col("source_path").contains(str(gone))))
    full = [r for r in facts(spark, data_dir(SCALE)) if r[2] != gone]
    assert facts(spark, fewer) == full


def test_single_region_state_has_state_quotient_one(spark):
    lq = catalog.lq_section_mesoregion(spark, data_dir(SCALE))
    geo = catalog.geography_dimensions(spark, data_dir(SCALE))
    meso = geo.where("nivel = 'mesorregiao'").select(F.col("id").alias("id_mesorregiao"), F.col("parent_id").alias("uf"))
    with_uf = lq.join(meso, "id_mesorregiao")
    per_state = with_uf.groupBy("ano", "uf").agg(F.countDistinct("id_mesorregiao").alias("k"))
    lone = with_uf.join(per_state.where("k = 1"), ["ano", "uf"])
    assert lone.count() > 0
    assert lone.where(F.col("indice_meso_est") != 1.0).count() == 0


def test_shares_of_a_region_sum_to_one(spark):
    s = catalog.regional_share(spark, data_dir(SCALE)).groupBy("ano", "id_municipio").agg(F.sum("share").alias("t"))
    assert s.where(F.abs(F.col("t") - 1) > 1e-12).count() == 0


codes = st.one_of(
    st.text(alphabet="0123456789", min_size=0, max_size=8),
    st.text(alphabet="0123456789", min_size=1, max_size=6).map(lambda s: "-" + s),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(codes, min_size=1, max_size=30))
def test_padding_agrees_with_zfill(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(zero_pad_code("c")).collect()]
    assert got == [v.zfill(5) for v in values]
