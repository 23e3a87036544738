"""Village boundaries: names and polygon bytes (well-known binary) as a second source for maps.

Shapes stay opaque bytes: the reports only carry them to the map, and match them to
villages by name alone (case-sensitive), as the dashboard does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import BOUNDARY
from .tables import read_parquet_table


def boundary_scan(boundaries: DataFrame) -> DataFrame:
    """Names and geometry with its size in bytes; repeated names stay repeated."""
    return boundaries.select("gid_4", "name_0", "name_3", "name_4", "type_4", "geometry",
                             F.octet_length("geometry").alias("n_bytes"))


def boundary_match_report(clean_places: DataFrame, boundaries: DataFrame) -> DataFrame:
    """How many boundaries each cleaned village name finds, and boundary names with no village."""
    villages = (clean_places.where(F.col("desa_kel").isNotNull()).groupBy("desa_kel")
                .agg(F.count(F.lit(1)).alias("n_locations"), F.count_distinct("kec").alias("n_districts")))
    names = (boundaries.where(F.col("name_4").isNotNull()).groupBy("name_4")
             .agg(F.count(F.lit(1)).alias("n_boundaries")))
    joined = villages.join(names, villages.desa_kel == names.name_4, "full")
    return joined.select(F.coalesce("desa_kel", "name_4").alias("desa_kel"),
                         F.coalesce("n_locations", F.lit(0)).cast("long").alias("n_locations"),
                         F.coalesce("n_boundaries", F.lit(0)).cast("long").alias("n_boundaries"),
                         F.coalesce("n_districts", F.lit(0)).cast("long").alias("n_districts"))


def boundary_match_sql(clean_lokasi_cte: str) -> str:
    """DuckDB SQL for ``boundary_match_report`` given the cleaned-locations CTE."""
    return f"""WITH {clean_lokasi_cte},
v AS (SELECT desa_kel, count(*) AS n_locations, count(DISTINCT kec) AS n_districts FROM clean_lokasi
      WHERE desa_kel IS NOT NULL GROUP BY desa_kel),
b AS (SELECT name_4, count(*) AS n_boundaries FROM batas_desa WHERE name_4 IS NOT NULL GROUP BY name_4)
SELECT COALESCE(v.desa_kel, b.name_4) AS desa_kel, COALESCE(v.n_locations, 0) AS n_locations,
  COALESCE(b.n_boundaries, 0) AS n_boundaries, COALESCE(v.n_districts, 0) AS n_districts
FROM v FULL OUTER JOIN b ON v.desa_kel = b.name_4"""
