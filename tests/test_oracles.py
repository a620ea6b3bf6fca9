"""Every table with a SQL statement of its content matches DuckDB on the raw tables.

The odd tables carry NULLs, repeated rows and repeated keys on top of the
usual dirt; sf0.001 is the smallest regular scale.
"""

import pytest

from tests.oracle import assert_same
from zipscope.operators import amenities, census, complaint_types, complaints, crime, health, housing, noise
from zipscope.plans import forecast_job, history_job, profile_job, staging_job

CASES = {
    "state_zip_areas": (profile_job.state_zip_areas, census.STATE_ZIP_AREAS_SQL),
    "census_levels": (profile_job.census_levels, census.CENSUS_LEVELS_SQL),
    "population_by_zip": (profile_job.population_by_zip, census.POPULATION_BY_ZIP_SQL),
    "zip_base": (profile_job.zip_base, census.ZIP_BASE_SQL),
    "subway_station_routes": (profile_job.subway_station_routes, amenities.SUBWAY_STATION_ROUTES_SQL),
    "bike_stations_geocoded": (profile_job.bike_stations_geocoded, profile_job.BIKE_STATIONS_GEOCODED_SQL),
    "bike_stations_by_zip": (profile_job.bike_stations_by_zip, profile_job.BIKE_STATIONS_BY_ZIP_SQL),
    "subway_stations_by_zip": (profile_job.subway_stations_by_zip, profile_job.SUBWAY_STATIONS_BY_ZIP_SQL),
    "subway_route_table": (profile_job.subway_route_table, profile_job.SUBWAY_ROUTE_TABLE_SQL),
    "food_stores_by_zip": (profile_job.food_stores_by_zip, amenities.FOOD_STORES_BY_ZIP_SQL),
    "zip_amenity_counts": (profile_job.zip_amenity_counts, profile_job.ZIP_AMENITY_COUNTS_SQL),
    "avg_price_per_sqft": (profile_job.avg_price_per_sqft, housing.AVG_PRICE_PER_SQFT_SQL),
    "precinct_zip_counts": (profile_job.precinct_zip_counts, crime.PRECINCT_ZIP_COUNTS_SQL),
    "crime_index_by_zip": (profile_job.crime_index_by_zip, crime.CRIME_INDEX_BY_ZIP_SQL),
    "complaint_type_counts": (profile_job.complaint_type_counts, complaints.COMPLAINT_TYPE_COUNTS_SQL),
    "complaint_scores": (profile_job.complaint_scores, complaints.COMPLAINT_SCORES_SQL),
    "medicare_payments_by_zip": (profile_job.medicare_payments_by_zip, health.MEDICARE_PAYMENTS_BY_ZIP_SQL),
    "medicare_payments_by_year": (profile_job.medicare_payments_by_year, health.MEDICARE_PAYMENTS_BY_YEAR_SQL),
    "facility_counts_by_zip": (profile_job.facility_counts_by_zip, health.FACILITY_COUNTS_BY_ZIP_SQL),
    "medical_summary": (profile_job.medical_summary, health.MEDICAL_SUMMARY_SQL),
    "hospital_by_zip": (profile_job.hospital_by_zip, health.HOSPITAL_BY_ZIP_SQL),
    "zip_livability_profile": (profile_job.zip_livability_profile, profile_job.ZIP_LIVABILITY_PROFILE_SQL),
    "county_profile_summary": (profile_job.county_profile_summary, profile_job.COUNTY_PROFILE_SUMMARY_SQL),
    "recommend_zips": (profile_job.recommend_zips, profile_job.RECOMMEND_ZIPS_SQL),
    "livability_history_by_year": (history_job.livability_history_by_year, history_job.LIVABILITY_HISTORY_BY_YEAR_SQL),
    "sales_with_complaint_history": (history_job.sales_with_complaint_history, history_job.SALES_WITH_COMPLAINT_HISTORY_SQL),
    "sales_typed_load": (staging_job.sales_typed_load, housing.TYPED_SALES_SQL),
    "sales_quarantine": (staging_job.sales_quarantine, housing.SALES_QUARANTINE_SQL),
    "sales_staged_by_year": (staging_job.sales_staged_by_year, staging_job.SALES_STAGED_BY_YEAR_SQL),
    "complaints_latest_state": (staging_job.complaints_latest_state, complaints.COMPLAINTS_LATEST_STATE_SQL),
    "complaint_zip_backfill": (staging_job.complaint_zip_backfill, staging_job.COMPLAINT_ZIP_BACKFILL_SQL),
    "complaint_scores_backfilled": (staging_job.complaint_scores_backfilled, staging_job.COMPLAINT_SCORES_BACKFILLED_SQL),
    "complaint_type_suggestions": (staging_job.complaint_type_suggestions, complaint_types.TYPE_SUGGESTIONS_SQL),
    "complaint_scores_all_spellings": (staging_job.complaint_scores_all_spellings, complaint_types.SCORES_OF_ALL_SPELLINGS_SQL),
    "food_store_zip_check": (staging_job.food_store_zip_check, staging_job.FOOD_STORE_ZIP_CHECK_SQL),
    "geocode_match_audit": (staging_job.geocode_match_audit, staging_job.GEOCODE_MATCH_AUDIT_SQL),
    "zip_code_normalization": (staging_job.zip_code_normalization, staging_job.ZIP_CODE_NORMALIZATION_SQL),
    "zip_key_conformance": (staging_job.zip_key_conformance, staging_job.ZIP_KEY_CONFORMANCE_SQL),
    "raw_null_audit": (staging_job.raw_null_audit, staging_job.RAW_NULL_AUDIT_SQL),
    "daily_noise_counts": (staging_job.daily_noise_counts, noise.DAILY_NOISE_COUNTS_SQL),
    "yearly_sales_panel": (forecast_job.yearly_sales_panel, housing.YEARLY_SALES_PANEL_SQL),
    "next_year_price_label": (forecast_job.next_year_price_label, housing.NEXT_YEAR_PRICE_LABEL_SQL),
    "price_history_growth": (forecast_job.price_history_growth, housing.PRICE_HISTORY_GROWTH_SQL),
    "forecast_feature_panel": (forecast_job.forecast_feature_panel, forecast_job.FORECAST_FEATURE_PANEL_SQL),
    "feature_null_fractions": (forecast_job.feature_null_fractions, forecast_job.FEATURE_NULL_FRACTIONS_SQL),
    "feature_column_means": (forecast_job.feature_column_means, forecast_job.FEATURE_COLUMN_MEANS_SQL),
    "impute_feature_means": (forecast_job.impute_feature_means, forecast_job.IMPUTE_FEATURE_MEANS_SQL),
    "labelled_scoring_split": (forecast_job.labelled_scoring_split, forecast_job.LABELLED_SCORING_SPLIT_SQL),
    "temporal_train_test_split": (forecast_job.temporal_train_test_split, forecast_job.TEMPORAL_TRAIN_TEST_SPLIT_SQL),
    "assembled_features": (forecast_job.assembled_features, forecast_job.ASSEMBLED_FEATURES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd_dir, scratch, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd_dir), sql, odd_dir, ordered=name == "population_by_zip")


@pytest.mark.parametrize(
    "name",
    ["zip_livability_profile", "hospital_by_zip", "subway_route_table", "assembled_features", "raw_null_audit",
     "complaint_scores_backfilled", "complaint_type_suggestions", "complaint_scores_all_spellings", "daily_noise_counts"],
)
def test_matches_sql_at_smallest_scale(spark, sf0001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf0001), sql, sf0001)
