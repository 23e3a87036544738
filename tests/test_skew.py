"""Jobs stay exact when one key holds a third of all rows.

The tables are derived from the smallest test folder: a third of the readings are
moved to one child, and a third of the staging rows to one identity number.
"""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, rows_of_spark, rows_of_sql
from growthwatch import jobs
from growthwatch.operators import quality_sql
from growthwatch.plans import analytics_sql, reports_sql

SKEWED = [
    ("weight_change_between_readings", analytics_sql.WEIGHT_CHANGE_BETWEEN_READINGS_SQL),
    ("child_latest_status", analytics_sql.CHILD_LATEST_STATUS_SQL),
    ("persistent_stunting_children", analytics_sql.PERSISTENT_STUNTING_CHILDREN_SQL),
    ("monthly_coverage", analytics_sql.MONTHLY_COVERAGE_SQL),
    ("stunting_transitions", analytics_sql.STUNTING_TRANSITIONS_SQL),
    ("children_by_sex", reports_sql.CHILDREN_BY_SEX_SQL),
    ("prevalence_by_village", reports_sql.PREVALENCE_BY_VILLAGE_SQL),
    ("nik_conflicts", quality_sql.NIK_CONFLICTS_SQL),
    ("same_day_readings", quality_sql.SAME_DAY_READINGS_SQL),
]


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    src = os.path.join(data_root, "sf0.001")
    out = str(tmp_path_factory.mktemp("skewed"))
    def read(t):
        return spark.read.parquet(os.path.join(src, f"{t}.parquet"))

    hot_child = read("balita").agg(F.min("balita_id")).first()[0]
    hot_nik = read("dataset").agg(F.min("nik")).first()[0]
    readings = read("pengukuran").withColumn(
        "balita_id", F.when(F.col("pengukuran_id") % 3 == 0, F.lit(hot_child)).otherwise(F.col("balita_id")))
    staging = read("dataset").withColumn(
        "nik", F.when(F.abs(F.hash("nama", "tanggal_pengukuran")) % 3 == 0, F.lit(hot_nik)).otherwise(F.col("nik")))
    tables = {"pengukuran": readings, "dataset": staging}
    for t in ("lokasi", "balita", "batas_desa", "dataset_late"):
        tables[t] = read(t)
    for t, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(out, f"{t}.parquet"))
    return out, duck(out)


@pytest.mark.parametrize("name,sql", SKEWED, ids=[s[0] for s in SKEWED])
def test_job_is_exact_under_a_hot_key(spark, skewed, name, sql):
    folder, con = skewed
    assert diff(rows_of_spark(getattr(jobs, name)(spark, folder)), rows_of_sql(con, sql)) is None
