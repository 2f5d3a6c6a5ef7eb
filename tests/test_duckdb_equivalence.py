"""Each query against an independent DuckDB statement of its definition."""

import pytest

from table_checks import assert_same_rows, data_dir, duck
from regiolq import catalog
from regiolq.operators import analytics, deliveries, development, dimensions, enrich, quality, quotient, serving, sketches

CASES = {
    "delivery_manifest": deliveries.DELIVERY_MANIFEST_SQL,
    "industry_dimension": dimensions.INDUSTRY_DIMENSION_SQL,
    "geography_dimensions": dimensions.GEOGRAPHY_DIMENSIONS_SQL,
    "dictionary_duplicates": dimensions.DICTIONARY_DUPLICATES_SQL,
    "distinct_sector_lookup": dimensions.SECTOR_LOOKUP_SQL,
    "establishment_conform": enrich.ESTABLISHMENT_CONFORM_SQL,
    "snowflake_enrich": enrich.SNOWFLAKE_ENRICH_SQL,
    "cell_counts": enrich.CELL_COUNTS_SQL,
    "regional_share": quotient.REGIONAL_SHARE_SQL,
    "national_share": quotient.NATIONAL_SHARE_SQL,
    "state_share": quotient.STATE_SHARE_SQL,
    "lq_section_municipality": quotient.LQ_SECTION_MUNICIPALITY_SQL,
    "lq_division_municipality": quotient.LQ_DIVISION_MUNICIPALITY_SQL,
    "lq_section_microregion": quotient.LQ_SECTION_MICROREGION_SQL,
    "lq_division_microregion": quotient.LQ_DIVISION_MICROREGION_SQL,
    "lq_section_mesoregion": quotient.LQ_SECTION_MESOREGION_SQL,
    "lq_division_mesoregion": quotient.LQ_DIVISION_MESOREGION_SQL,
    "lq_all_levels": quotient.LQ_ALL_LEVELS_SQL,
    "lq_weighted": quotient.LQ_WEIGHTED_SQL,
    "establishment_growth": analytics.ESTABLISHMENT_GROWTH_SQL,
    "sector_rollup": analytics.SECTOR_ROLLUP_SQL,
    "top_specializations": analytics.TOP_SPECIALIZATIONS_SQL,
    "specialization_trend": analytics.SPECIALIZATION_TREND_SQL,
    "emerging_specializations": analytics.EMERGING_SPECIALIZATIONS_SQL,
    "persistent_specializations": analytics.PERSISTENT_SPECIALIZATIONS_SQL,
    "sector_specialized_regions": analytics.SECTOR_SPECIALIZED_REGIONS_SQL,
    "diversity_ubiquity": analytics.DIVERSITY_UBIQUITY_SQL,
    "lq_classification": analytics.LQ_CLASSIFICATION_SQL,
    "surrogate_ids": analytics.SURROGATE_IDS_SQL,
    "redelivery_impact": analytics.REDELIVERY_IMPACT_SQL,
    "primary_key_check": quality.PRIMARY_KEY_CHECK_SQL,
    "foreign_key_check": quality.FOREIGN_KEY_CHECK_SQL,
    "join_loss_audit": quality.JOIN_LOSS_AUDIT_SQL,
    "rejected_rows_report": quality.REJECTED_ROWS_SQL,
    "raw_code_profile": quality.RAW_CODE_PROFILE_SQL,
    "growth_decomposition": development.GROWTH_DECOMPOSITION_SQL,
    "industry_agglomeration": development.INDUSTRY_AGGLOMERATION_SQL,
    "diversification_options": development.DIVERSIFICATION_OPTIONS_SQL,
    "heavy_hitter_municipalities": sketches.HEAVY_HITTERS_SQL,
    "view_section_municipality": serving.VIEW_SECTION_MUNICIPALITY_SQL,
    "view_division_municipality": serving.VIEW_DIVISION_MUNICIPALITY_SQL,
    "view_section_microregion": serving.VIEW_SECTION_MICROREGION_SQL,
    "view_division_microregion": serving.VIEW_DIVISION_MICROREGION_SQL,
    "view_section_mesoregion": serving.VIEW_SECTION_MESOREGION_SQL,
    "view_division_mesoregion": serving.VIEW_DIVISION_MESOREGION_SQL,
}


@pytest.mark.parametrize("scale", ["odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb_sql(spark, name, scale):
    df = getattr(catalog, name)(spark, data_dir(scale))
    assert_same_rows(df, duck(scale), CASES[name])
