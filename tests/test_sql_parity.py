"""Each job against an independent DuckDB formulation of its result, on tables with odd rows.

The odd tables hold NULLs, repeated rows and repeated keys in every table.
"""

import os

import pytest

from compare import diff, duck, rows_of_spark, rows_of_sql
from growthwatch import jobs
from growthwatch.functions.sql_text import CLEAN_LOKASI_CTE
from growthwatch.operators import cleaning_sql, quality_sql, star_sql
from growthwatch.plans import analytics_sql, normalise_sql, reports_sql
from growthwatch.sources import sources_sql
from growthwatch.sources.boundaries import boundary_match_sql
from growthwatch.streaming import staging_sql

PAIRS = [
    ("monthly_trend", reports_sql.MONTHLY_TREND_SQL),
    ("kpi_stunting", reports_sql.KPI_STUNTING_SQL),
    ("kpi_wasting", reports_sql.KPI_WASTING_SQL),
    ("kpi_underweight", reports_sql.KPI_UNDERWEIGHT_SQL),
    ("kpi_overweight", reports_sql.KPI_OVERWEIGHT_SQL),
    ("kpi_all_periods", reports_sql.KPI_ALL_PERIODS_SQL),
    ("kpi_latest_month", reports_sql.KPI_LATEST_MONTH_SQL),
    ("percent_labels", reports_sql.PERCENT_LABELS_SQL),
    ("prevalence_by_village", reports_sql.PREVALENCE_BY_VILLAGE_SQL),
    ("select_measures", reports_sql.SELECT_MEASURES_SQL),
    ("readings_by_village", reports_sql.READINGS_BY_VILLAGE_SQL),
    ("children_by_sex", reports_sql.CHILDREN_BY_SEX_SQL),
    ("status_counts_bb_tb", reports_sql.STATUS_COUNTS_BB_TB_SQL),
    ("status_counts_bb_u", reports_sql.STATUS_COUNTS_BB_U_SQL),
    ("status_counts_tb_u", reports_sql.STATUS_COUNTS_TB_U_SQL),
    ("stunting_by_boundary", reports_sql.STUNTING_BY_BOUNDARY_SQL),
    ("case_count_distribution", reports_sql.CASE_COUNT_DISTRIBUTION_SQL),
    ("period_domain", reports_sql.PERIOD_DOMAIN_SQL),
    ("date_range_flag", reports_sql.DATE_RANGE_FLAG_SQL),
    ("report_csv_export", reports_sql.MONTHLY_TREND_SQL),
    ("clean_readings", cleaning_sql.CLEAN_READINGS_SQL),
    ("clean_children", cleaning_sql.CLEAN_CHILDREN_SQL),
    ("clean_locations", cleaning_sql.CLEAN_LOCATIONS_SQL),
    ("warehouse_load", cleaning_sql.CLEAN_CHILDREN_SQL),
    ("drop_invalid_readings", cleaning_sql.DROP_INVALID_READINGS_SQL),
    ("sentinel_to_null", cleaning_sql.SENTINEL_TO_NULL_SQL),
    ("fill_unknown", cleaning_sql.FILL_UNKNOWN_SQL),
    ("birth_medians", cleaning_sql.BIRTH_MEDIANS_SQL),
    ("title_case_names", cleaning_sql.TITLE_CASE_NAMES_SQL),
    ("normalize_parent_slash", cleaning_sql.NORMALIZE_PARENT_SLASH_SQL),
    ("classify_bands", cleaning_sql.CLASSIFY_BANDS_SQL),
    ("backfill_labels", cleaning_sql.BACKFILL_LABELS_SQL),
    ("case_count", cleaning_sql.CASE_COUNT_SQL),
    ("build_dim_date", star_sql.DIM_DATE_SQL),
    ("build_dim_lokasi", star_sql.DIM_LOKASI_SQL),
    ("build_dim_pengukuran", star_sql.DIM_PENGUKURAN_SQL),
    ("build_dim_balita", star_sql.DIM_BALITA_SQL),
    ("build_dim_status", star_sql.DIM_STATUS_SQL),
    ("build_fact_gizi", star_sql.FACT_GIZI_SQL),
    ("star_view", star_sql.STAR_VIEW_SQL),
    ("fact_positional_keys", star_sql.FACT_POSITIONAL_KEYS_SQL),
    ("refresh_warehouse", star_sql.REFRESH_WAREHOUSE_SQL),
    ("nik_conflicts", quality_sql.NIK_CONFLICTS_SQL),
    ("same_day_readings", quality_sql.SAME_DAY_READINGS_SQL),
    ("distinct_staging", quality_sql.DISTINCT_STAGING_SQL),
    ("lost_staging_rows", quality_sql.LOST_STAGING_ROWS_SQL),
    ("orphan_readings", quality_sql.ORPHAN_READINGS_SQL),
    ("ignored_corrections", quality_sql.IGNORED_CORRECTIONS_SQL),
    ("label_spelling_groups", quality_sql.LABEL_SPELLING_GROUPS_SQL),
    ("label_score_disagreement", quality_sql.LABEL_SCORE_DISAGREEMENT_SQL),
    ("check_constraints", quality_sql.CHECK_CONSTRAINTS_SQL),
    ("weight_change_between_readings", analytics_sql.WEIGHT_CHANGE_BETWEEN_READINGS_SQL),
    ("child_latest_status", analytics_sql.CHILD_LATEST_STATUS_SQL),
    ("persistent_stunting_children", analytics_sql.PERSISTENT_STUNTING_CHILDREN_SQL),
    ("monthly_coverage", analytics_sql.MONTHLY_COVERAGE_SQL),
    ("stunting_by_sex_month", analytics_sql.STUNTING_BY_SEX_MONTH_SQL),
    ("yearly_prevalence_change", analytics_sql.YEARLY_PREVALENCE_CHANGE_SQL),
    ("prevalence_by_district", analytics_sql.PREVALENCE_BY_DISTRICT_SQL),
    ("prevalence_by_health_post", analytics_sql.PREVALENCE_BY_HEALTH_POST_SQL),
    ("village_monthly_prevalence", analytics_sql.VILLAGE_MONTHLY_PREVALENCE_SQL),
    ("village_kpi_all_periods", analytics_sql.VILLAGE_KPI_ALL_PERIODS_SQL),
    ("boundary_scan", sources_sql.BOUNDARY_SCAN_SQL),
    ("boundary_match_report", boundary_match_sql(CLEAN_LOKASI_CTE)),
    ("snapshot_tables", sources_sql.SNAPSHOT_TABLES_SQL),
    ("csv_roundtrip", sources_sql.CSV_ROUNDTRIP_SQL),
    ("stream_staging_to_readings", staging_sql.STREAM_STAGING_TO_READINGS_SQL),
    ("stream_monthly_rates", staging_sql.STREAM_MONTHLY_RATES_SQL),
    ("stream_quarantine", staging_sql.STREAM_QUARANTINE_SQL),
    ("normalise_batch", normalise_sql.NORMALISE_BATCH_SQL),
    ("age_band_prevalence", analytics_sql.AGE_BAND_PREVALENCE_SQL),
    ("stunting_transitions", analytics_sql.STUNTING_TRANSITIONS_SQL),
    ("health_post_reporting_gaps", analytics_sql.HEALTH_POST_REPORTING_GAPS_SQL),
    ("skdn_by_village_month", analytics_sql.SKDN_BY_VILLAGE_MONTH_SQL),
    ("implausible_zscores", analytics_sql.IMPLAUSIBLE_ZSCORES_SQL),
    ("time_to_recovery", analytics_sql.TIME_TO_RECOVERY_SQL),
    ("smoothed_village_rates", analytics_sql.SMOOTHED_VILLAGE_RATES_SQL),
]


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    return folder, duck(folder)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, odd, name, sql):
    folder, con = odd
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    assert diff(got, rows_of_sql(con, sql)) is None
