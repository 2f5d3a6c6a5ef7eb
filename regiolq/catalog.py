"""Named queries over one data folder.

Each function takes ``(spark, base_dir)``, reads the delivered tables of
``base_dir`` and returns a DataFrame. Most are lazy and write nothing; the
layer-job queries (bronze, silver, gold, serving refresh, dimension load,
full rebuild) run their job into a new folder under the session's shared
scratch folder and return what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolq.model import Study
from regiolq.operators import analytics as A
from regiolq.operators import complexity as CX
from regiolq.operators import deliveries as D
from regiolq.operators import development as DEV
from regiolq.operators import dimensions as DIM
from regiolq.operators import quality as QA
from regiolq.operators import quotient as Q
from regiolq.operators import profiles as PR
from regiolq.operators import similarity as SIM
from regiolq.operators import sketches as SK
from regiolq.operators import vocations as V
from regiolq.plans import layers as L
from regiolq.plans.history import history_job
from regiolq.plans.warehouse import Warehouse, fresh_root


# -- conformed rows and dimensions ------------------------------------------
def establishment_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current establishment rows of both layouts as ano, id_municipio, classe."""
    return Study.of(spark, base_dir).conformed.select("ano", "id_municipio", "classe")


def delivery_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw delivery with its year, layout, row count and whether it is current."""
    return Study.of(spark, base_dir).manifest


def geography_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four geographic dimensions in one table: nivel, id, nome, parent_id."""
    return DIM.geography_long(Study.of(spark, base_dir).geography)


def industry_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per industry class with its division and numbered section."""
    return Study.of(spark, base_dir).industry


def dictionary_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Industry dictionary lines of repeated classes, marking the kept line."""
    return DIM.dictionary_duplicates(Study.of(spark, base_dir).tables.cnae_dictionary)


def distinct_sector_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct section and division label rows of the industry dimension."""
    return DIM.sector_lookup(Study.of(spark, base_dir).industry)


def snowflake_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed rows with their region chain and sector; unmatched rows dropped."""
    return Study.of(spark, base_dir).enriched


# -- counts and shares -------------------------------------------------------
def cell_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched rows per (ano, id_uf, id_municipio, classe)."""
    cells = Study.of(spark, base_dir).cells
    return cells.groupBy("ano", "id_uf", "id_municipio", "classe").agg(F.sum("n").alias("n"))


def regional_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each section's share of a municipality's rows per year."""
    return Q.regional_share(Study.of(spark, base_dir).cells)


def national_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each section's and division's share of the year's rows."""
    return Q.national_share(Study.of(spark, base_dir).cells)


def state_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each section's and division's share of each state's rows per year."""
    return Q.state_share(Study.of(spark, base_dir).cells)


# -- the six facts -------------------------------------------------------------
def lq_section_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location quotients per municipality and section (fact_sec_muni)."""
    return Study.of(spark, base_dir).fact("muni", "secao")


def lq_division_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location quotients per municipality and division (fact_div_muni)."""
    return Study.of(spark, base_dir).fact("muni", "divisao")


def lq_section_microregion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location quotients per microregion and section (fact_sec_micro)."""
    return Study.of(spark, base_dir).fact("micro", "secao")


def lq_division_microregion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location quotients per microregion and division (fact_div_micro)."""
    return Study.of(spark, base_dir).fact("micro", "divisao")


def lq_section_mesoregion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location quotients per mesoregion and section (fact_sec_meso)."""
    return Study.of(spark, base_dir).fact("meso", "secao")


def lq_division_mesoregion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location quotients per mesoregion and division (fact_div_meso)."""
    return Study.of(spark, base_dir).fact("meso", "divisao")


def lq_all_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """All six grains in one table, tagged by nivel_geo and nivel_setor."""
    return Study.of(spark, base_dir).all_levels


def lq_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Section quotients per municipality counting active jobs, not rows."""
    st = Study.of(spark, base_dir)
    lq = st.quotients([("muni", "secao")], st.cells, measure="w")
    return Q.as_fact(lq, "muni", "secao")


# -- serving tables ------------------------------------------------------------
def _view(spark: SparkSession, base_dir: str, geo_level: str, sector_level: str) -> DataFrame:
    return Study.of(spark, base_dir).view(geo_level, sector_level)


def view_section_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """fact_sec_muni with region names and ids up to the state and section labels."""
    return _view(spark, base_dir, "muni", "secao")


def view_division_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """fact_div_muni with region names and ids up to the state and division labels."""
    return _view(spark, base_dir, "muni", "divisao")


def view_section_microregion(spark: SparkSession, base_dir: str) -> DataFrame:
    """fact_sec_micro with region names and ids up to the state and section labels."""
    return _view(spark, base_dir, "micro", "secao")


def view_division_microregion(spark: SparkSession, base_dir: str) -> DataFrame:
    """fact_div_micro with region names and ids up to the state and division labels."""
    return _view(spark, base_dir, "micro", "divisao")


def view_section_mesoregion(spark: SparkSession, base_dir: str) -> DataFrame:
    """fact_sec_meso with region names and ids up to the state and section labels."""
    return _view(spark, base_dir, "meso", "secao")


def view_division_mesoregion(spark: SparkSession, base_dir: str) -> DataFrame:
    """fact_div_meso with region names and ids up to the state and division labels."""
    return _view(spark, base_dir, "meso", "divisao")


# -- reports over the facts ----------------------------------------------------
def establishment_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per municipality and year with the change from its previous year of data."""
    return A.establishment_growth(Study.of(spark, base_dir).cells)


def sector_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per year at class, division, section and total level."""
    return A.sector_rollup(Study.of(spark, base_dir).cells)


def lq_section_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """National section quotients as one map per municipality and year."""
    st = Study.of(spark, base_dir)
    return A.lq_section_matrix(st.fact("muni", "secao"), st.industry)


def top_specializations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most specialized sections of each municipality per year."""
    return A.top_specializations(Study.of(spark, base_dir).fact("muni", "secao"))


def lq_trend_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly change of state-level section quotients, without municipal noise."""
    return A.lq_trend_by_state(Study.of(spark, base_dir).cells)


def specialization_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year change of each municipality-division national quotient."""
    return A.specialization_trend(Study.of(spark, base_dir).fact("muni", "divisao"))


def emerging_specializations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality-division pairs that become specialized in a year."""
    return A.emerging_specializations(Study.of(spark, base_dir).fact("muni", "divisao"))


def persistent_specializations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality-section pairs specialized in every year of the municipality."""
    return A.persistent_specializations(Study.of(spark, base_dir).fact("muni", "secao"))


def sector_specialized_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division and year, the specialized municipalities and their share of rows."""
    st = Study.of(spark, base_dir)
    return A.sector_specialized_regions(st.fact("muni", "divisao"), st.cells)


def diversity_ubiquity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Specialized divisions per municipality and specialized municipalities per division."""
    return A.diversity_ubiquity(Study.of(spark, base_dir).fact("muni", "divisao"))


def lq_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every quotient of the six grains labelled specialized, average or low."""
    return A.lq_classification(Study.of(spark, base_dir).all_levels)


def surrogate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deterministic sequential ids for the rows of each fact grain."""
    return A.surrogate_ids(Study.of(spark, base_dir).all_levels)


def lq_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deviation of each grain and year from the quotient laws, before rounding."""
    return A.consistency_check(Study.of(spark, base_dir).quotient_table)


def redelivery_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact cells changed by corrected deliveries: earliest versus latest delivery."""
    st = Study.of(spark, base_dir)
    # Quotients never mix years, so only years with a corrected delivery can
    # differ; both sides are computed for those years alone.
    years = [r["ano"] for r in st.manifest.where(~F.col("vigente")).select("ano").distinct().collect()]
    in_years = F.col("ano_arquivo").isin(years) | (F.col("layout") == "csv")
    earliest = D.superseded_deliveries(st.manifest, earliest=True).where(in_years)
    old_rows = st.conformed_with_file(earliest).where(F.col("ano").isin(years))
    old = Q.all_levels(st.cells_of(old_rows))
    new = st.all_levels.where(F.col("ano").isin(years))
    return A.fact_differences(old, new)


# -- data quality -------------------------------------------------------------
def primary_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null or repeated keys of the five dimensions."""
    st = Study.of(spark, base_dir)
    return QA.primary_key_check(QA.dimension_keys(st.geography, st.industry))


def foreign_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension and fact rows whose parent key does not exist."""
    st = Study.of(spark, base_dir)
    return QA.foreign_key_check(st.geography, st.facts())


def join_loss_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, conformed rows lost in the dimension joins."""
    st = Study.of(spark, base_dir)
    return QA.join_loss_audit(st.conformed, st.municipality_keys, st.industry_keys)


def rejected_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every counted raw row that does not reach the facts, with its first failing reason."""
    st = Study.of(spark, base_dir)
    return QA.rejected_rows(st.annotated, st.geography.municipio, st.municipality_keys, st.industry_keys)


def raw_code_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw class and municipality code forms per current delivery."""
    return QA.raw_code_profile(Study.of(spark, base_dir).annotated)


# -- sketches -------------------------------------------------------------------
def approx_distinct_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct classes per municipality and year."""
    return SK.approx_distinct_classes(Study.of(spark, base_dir).enriched)


def approx_lq_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of municipal section quotients."""
    return SK.approx_lq_quantiles(Study.of(spark, base_dir).fact("muni", "secao"))


def heavy_hitter_municipalities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipalities holding at least 1% of a year's rows."""
    return SK.heavy_hitters(Study.of(spark, base_dir).cells)


def sampled_lq_estimate(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Municipality-section quotients estimated from a 10% sample of the rows."""
    st = Study.of(spark, base_dir)
    cells = st.cells_of(SK.sample_rows(st.conformed, fraction, seed))
    lq = Q.quotients(cells, [("muni", "secao")])
    return lq.select(
        "ano",
        F.col("id_regiao").alias("id_municipio"),
        F.col("setor").alias("secao"),
        F.col("w_rs").alias("n_amostra"),
        F.col("indice_nac").alias("indice_muni_nac"),
        F.col("indice_est").alias("indice_muni_est"),
    )


# -- layer jobs -----------------------------------------------------------------
# Each writes into a new folder under the session's shared scratch folder
# (checkpoint folder, else SQL warehouse folder) and returns what it wrote.
def bronze_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land current raw deliveries as one columnar dataset per base file name."""
    wh = Warehouse(spark, fresh_root(spark, "bronze"))
    L.bronze_job(Study.of(spark, base_dir), wh)
    return wh.read("bronze").select("file_name", "layout", "ano_text", "municipio", "classe", "jobs_text")


def silver_layer_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the dimensions and the conformed establishments; rows per table."""
    wh = Warehouse(spark, fresh_root(spark, "silver"))
    return L._counts(spark, L.silver_job(Study.of(spark, base_dir), wh))


def dimension_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the checked dimensions, parents first; rows loaded per table."""
    wh = Warehouse(spark, fresh_root(spark, "dimensions"))
    return L._counts(spark, L.dimension_load(Study.of(spark, base_dir), wh))


def gold_layer_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load dimensions, write the six facts and serving tables; the facts written."""
    wh = Warehouse(spark, fresh_root(spark, "gold"))
    return L.gold_job(Study.of(spark, base_dir), wh)


def serving_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the six serving tables from stored facts; rows per table."""
    st = Study.of(spark, base_dir)
    wh = Warehouse(spark, fresh_root(spark, "serving"))
    L.write_facts(st, wh, st.quotient_table)
    return L._counts(spark, L.serving_refresh(st, wh))


def full_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze, silver and gold from the raw deliveries; rows per table written."""
    wh = Warehouse(spark, fresh_root(spark, "rebuild"))
    return L._counts(spark, L.full_rebuild(Study.of(spark, base_dir), wh))


def fact_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every published version of each quotient with the period in which it was current."""
    return history_job(Study.of(spark, base_dir), Warehouse(spark, fresh_root(spark, "history")))


# -- development policy ---------------------------------------------------------
def growth_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's yearly change per section as national, sectoral and regional effect."""
    return DEV.growth_decomposition(Study.of(spark, base_dir).cells)


def industry_agglomeration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each division's jobs gather in few regions, per year and level."""
    st = Study.of(spark, base_dir)
    return DEV.industry_agglomeration(DEV.job_cells(st.conformed, st.municipality_keys, st.industry_keys))


def diversification_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divisions each microregion could take up next, the closest to its present ones first."""
    return DEV.diversification_options(Study.of(spark, base_dir).fact("micro", "divisao"))


def significant_specializations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which specializations of municipalities are more than chance, per year and division."""
    return V.significant_specializations(Study.of(spark, base_dir).cells)


def vocation_phases(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each municipality's sector mix changed, and towards which section."""
    return V.vocation_phases(Study.of(spark, base_dir).cells)


def industry_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Industry classes that settle in the same microregions, as a tree per year."""
    return V.industry_links(Study.of(spark, base_dir).cells)


# -- structure of the economy ---------------------------------------------------------
def peer_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five microregions with the most similar section mix, per microregion and year."""
    return SIM.peer_regions(Study.of(spark, base_dir).cells)


def economic_complexity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Economic complexity index of municipalities per year."""
    return CX.economic_complexity(Study.of(spark, base_dir).fact("muni", "divisao"))


def region_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of municipalities with similar section quotient profiles."""
    st = Study.of(spark, base_dir)
    return PR.region_clusters(A.lq_section_matrix(st.fact("muni", "secao"), st.industry))


def specialization_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next year's national section quotient of each municipality, from its linear trend."""
    return PR.specialization_forecast(Study.of(spark, base_dir).fact("muni", "secao"))


def sector_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Herfindahl index and dissimilarity from the national mix, per municipality and year."""
    return A.sector_concentration(Study.of(spark, base_dir).cells)
