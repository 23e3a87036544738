"""Reading a whole relational table over JDBC, split into parallel id ranges.

Spark's partitioned JDBC read gives the first range every id below its upper edge
and every NULL id, and the last range every id from its lower edge up, so each row
is read exactly once whatever the bounds. Bounds default to the table's own
minimum and maximum id, fetched by one small aggregate query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .tables import conform


def jdbc_scan(spark: SparkSession, url: str, table: str, id_col: str, num_partitions: int,
              properties: dict | None = None, lower: int | None = None, upper: int | None = None,
              schema: T.StructType | None = None) -> DataFrame:
    props = dict(properties or {})
    if lower is None or upper is None:
        bounds = spark.read.jdbc(url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) b",
                                 properties=props).first()
        lower = bounds["LO"] if "LO" in bounds else bounds["lo"]
        upper = bounds["HI"] if "HI" in bounds else bounds["hi"]
    if lower is None:  # empty table or only NULL ids: a single unpartitioned read
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=id_col, lowerBound=int(lower), upperBound=int(upper) + 1,
                             numPartitions=max(1, num_partitions), properties=props)
    return conform(df, schema) if schema is not None else df
