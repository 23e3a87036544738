"""Reading the source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import SOURCE_SCHEMAS
from ..session import path_exists


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order with its types (a projection: pushdown is kept)."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return conform(df, schema) if schema is not None else df


class Sources:
    """The source tables of one folder (``<folder>/<name>.parquet``), read lazily.

    Any table can be replaced, e.g. by a grown copy after an incremental load.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._tables: dict[str, DataFrame] = dict(overrides)

    def path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(f"no folder to read {name} from")
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_parquet_table(self.spark, self.path(name), SOURCE_SCHEMAS.get(name))
        return self._tables[name]

    def with_tables(self, **tables: DataFrame) -> "Sources":
        merged = dict(self._tables)
        merged.update(tables)
        return Sources(self.spark, self.folder, **merged)

    @property
    def dataset(self) -> DataFrame:
        return self["dataset"]

    @property
    def lokasi(self) -> DataFrame:
        return self["lokasi"]

    @property
    def balita(self) -> DataFrame:
        return self["balita"]

    @property
    def pengukuran(self) -> DataFrame:
        return self["pengukuran"]

    @property
    def batas_desa(self) -> DataFrame:
        return self["batas_desa"]


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", **options) -> int:
    """Write ``df`` to a new folder and return its row count, observed during the write itself."""
    from pyspark.sql import Observation

    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.format(fmt).options(**options).save(path)
    return int(obs.get["n"])


LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_rejected", T.LongType()),
    T.StructField("part", T.StringType()),
])


class TableLog:
    """A table kept as immutable Parquet folders plus a small commit log.

    ``append`` writes a new folder and then records it; ``replace`` writes a new
    version and records that it supersedes everything before. Readers see only
    recorded folders, so a write stopped part way is invisible and simply redone,
    and nothing already written is ever deleted or overwritten in place. The log
    holds one tiny JSON file per commit (one writer at a time). A table can be kept in
    named parts, each replaced for itself; ``commit_parts`` shows all its parts at once.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self._entries: list | None = None

    @property
    def log_path(self) -> str:
        return f"{self.folder}/_log"

    def entries(self) -> list:
        """Commit entries in order (one small row per commit), read once per instance.

        With one writer at a time the writer's own view stays current: its commits are
        added to the cached list as they are recorded.
        """
        from pyspark.errors import AnalysisException

        if self._entries is None and path_exists(self.spark, self.log_path) is False:
            self._entries = []
        if self._entries is None:
            try:
                rows = [r.asDict() for r in self.spark.read.schema(LOG_SCHEMA).json(self.log_path).collect()]
            except AnalysisException:
                rows = []
            self._entries = sorted(rows, key=lambda r: r["seq"])
        return list(self._entries)

    def live(self, exclude_run: str | None = None) -> list:
        """Entries that make up the current contents."""
        out = []
        for e in self.entries():
            if exclude_run is not None and e["run_id"] == exclude_run:
                continue
            if e["kind"] == "replace":
                out = [x for x in out if e["part"] is not None and x["part"] != e["part"]]
            out.append(e)
        return out

    def committed(self, run_id: str):
        for e in self.entries():
            if e["run_id"] == run_id:
                return e
        return None

    def exists(self) -> bool:
        return bool(self.live())

    def read(self, exclude_run: str | None = None) -> DataFrame | None:
        paths = [e["path"] for e in self.live(exclude_run)]
        if not paths:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        df = reader.parquet(*paths)
        return conform(df, self.schema) if self.schema is not None else df

    def n_rows(self, exclude_run: str | None = None) -> int:
        return sum(int(e["n_rows"] or 0) for e in self.live(exclude_run))

    def _commit(self, kind: str, df: DataFrame, run_id: str, rejected: DataFrame | None) -> dict:
        import uuid

        tag = uuid.uuid4().hex[:12]
        path = f"{self.folder}/{kind}-{run_id}-{tag}"
        n_rows = write_counted(df, path)
        n_rej = 0
        if rejected is not None:
            n_rej = write_counted(rejected, f"{self.folder}/_rejected/{run_id}-{tag}")
        return self.record(kind, path, run_id, n_rows, n_rej)

    def record(self, kind: str, path: str, run_id: str, n_rows: int, n_rejected: int = 0) -> dict:
        """Commit a fully written folder."""
        return self._record([{"kind": kind, "path": path, "run_id": run_id, "n_rows": int(n_rows),
                              "n_rejected": int(n_rejected), "part": None}])[0]

    def _record(self, entries: list[dict]) -> list[dict]:
        """Append the entries to the log as one small JSON file, so that all of them count or none."""
        seq = max([e["seq"] for e in self.entries()], default=0) + 1
        entries = [{"seq": seq + i, **e} for i, e in enumerate(entries)]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)
        self._entries = self.entries() + entries
        return entries

    def commit_parts(self, parts: dict[str, tuple[str, DataFrame]], run_id: str) -> None:
        """Append to or replace several parts, given as (``"append"`` or ``"replace"``, rows), in one commit."""
        import uuid

        entries = []
        for part, (kind, df) in parts.items():
            path = f"{self.folder}/{part}-{run_id}-{uuid.uuid4().hex[:12]}"
            entries.append({"kind": kind, "path": path, "run_id": run_id, "n_rows": write_counted(df, path),
                            "n_rejected": 0, "part": part})
        self._record(entries)

    def append(self, df: DataFrame, run_id: str, rejected: DataFrame | None = None) -> dict:
        return self._commit("append", df, run_id, rejected)

    def replace(self, df: DataFrame, run_id: str) -> dict:
        return self._commit("replace", df, run_id, None)

    def rejected(self, run_id: str) -> DataFrame | None:
        e = self.committed(run_id)
        if e is None or not e["n_rejected"]:
            return None
        tag = e["path"].rsplit("-", 1)[1]
        return self.spark.read.parquet(f"{self.folder}/_rejected/{run_id}-{tag}")
