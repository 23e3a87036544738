"""Headed CSV exports and loads.

Exports are RFC 4180 style: a header row, fields quoted only when they hold the
delimiter, a quote or a line break (quotes doubled), NULL as an empty field,
dates as yyyy-MM-dd, and no trimming. An export lies directly at its path, where any
reader finds it. Nothing is ever deleted or overwritten, so each export has a path of its own;
``replace_exports`` keeps a series of them in one folder and ``latest_exports`` finds the one that counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import is_unreadable, parse_as
from .tables import TableLog, write_counted

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "",
}
READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "dateFormat": "yyyy-MM-dd",
    "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write a headed CSV as part files directly under ``path``, which must be new; return the rows written."""
    return write_counted(df.coalesce(1) if single_file else df, path, "csv", **WRITE_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV with an explicit schema, or infer types when none is given."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_csv_tolerant(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV whose dates and numbers may be unreadable: such a cell is NULL, the rest of its row stays.

    ``unreadable`` names the cells of each row that were lost this way; missing cells and
    the usual missing markers aren't among them. Text comes back exactly as it is. Columns
    go by their place, as in ``read_csv``.
    """
    text = read_csv(spark, path, T.StructType([T.StructField(f.name, T.StringType()) for f in schema]))
    typed = [f for f in schema if not isinstance(f.dataType, T.StringType)]
    lost = F.array(*[F.when(is_unreadable(f.name, f.dataType), F.lit(f.name)) for f in typed]).cast("array<string>")
    return text.select(*[parse_as(f.name, f.dataType).alias(f.name) for f in schema],
                       F.array_compact(lost).alias("unreadable"))


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str, single_file: bool = False) -> DataFrame:
    """Export each table to ``<folder>/<name>.csv``; one row per table with rows written."""
    rows = [(name, write_csv(df, f"{folder.rstrip('/')}/{name}.csv", single_file)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "tbl string, n_rows bigint")


def replace_exports(spark: SparkSession, tables: dict[str, DataFrame], folder: str, single_file: bool = False) -> DataFrame:
    """Export the tables in place of those exported to ``folder`` before; returns as ``snapshot_tables``.

    All tables change over at once, when the last is written. Readers of the earlier export aren't disturbed.
    """
    run, folder = uuid.uuid4().hex[:12], folder.rstrip("/")
    written = snapshot_tables(spark, tables, f"{folder}/{run}", single_file)
    TableLog(spark, folder).record("replace", f"{folder}/{run}", run, len(tables))
    return written


def latest_exports(spark: SparkSession, folder: str) -> str:
    """The folder that holds the CSV files of the last finished export to ``folder``."""
    live = TableLog(spark, folder).live()
    if not live:
        raise FileNotFoundError(f"nothing has been exported to {folder}")
    return live[-1]["path"]
