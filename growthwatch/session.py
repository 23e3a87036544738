"""Session helpers: the shared folder for checkpoints and intermediate tables."""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and materialised steps.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a temporary folder of its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        conf_dir = tempfile.mkdtemp(prefix="growthwatch-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/growthwatch/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """The cluster file system holding ``path`` and the path object."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


@contextlib.contextmanager
def writer_lock(spark: SparkSession, folder: str, run_id: str):
    """Let one run at a time write under ``folder``.

    The lock is a file created only if absent (atomic on the cluster file system) and
    holding the run id. A run restarted with the same id takes its own lock over; any
    other run is refused while it exists, and so is every run where the file system can't be reached. The lock is removed when the run succeeds and
    kept when it fails, so only that run can resume.
    """
    fs, lock = _file_system(spark, f"{folder.rstrip('/')}/_writer.lock")
    jvm = spark.sparkContext._jvm
    try:
        out = fs.create(lock, False)
        out.writeBytes(run_id)
        out.close()
    except Exception:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(lock)))
        holder = reader.readLine()
        reader.close()
        if holder != run_id:
            raise RuntimeError(f"run {holder!r} is writing under {folder}; one writer at a time")
    yield
    fs.delete(lock, False)


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether a path exists, asked of the cluster's file system; None when that cannot be asked."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
    except Exception:
        return None


def materialize(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Cut lineage: write ``df`` once as a Parquet table in the shared folder and read it back.

    Like a reliable checkpoint it survives executor loss and freezes non-deterministic
    layouts (sampled range bounds, row positions), but the data is computed only once.
    ``large_rows``: rows have megabytes. Each then gets its own Parquet page, as readers and writers hold pages whole.
    """
    spark = df.sparkSession
    path = work_dir(spark, "stage")
    df.write.options(**{"parquet.page.size.row.check.min": "1"} if large_rows else {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scalar(df: DataFrame):
    """The single row of a global aggregate (a bounded, one-row result)."""
    return df.first()


def cluster_conf(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Session settings for large runs (hundreds of executors, tens of TB of readings).

    Adaptive execution coalesces small shuffle partitions and splits skewed join
    partitions; the broadcast threshold is an explicit cap on what the planner may
    broadcast; streaming state lives in RocksDB so de-duplication state can exceed memory.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def configure(builder: SparkSession.Builder, shuffle_partitions: int = 4000) -> SparkSession.Builder:
    """Apply ``cluster_conf`` to a session builder."""
    for k, v in cluster_conf(shuffle_partitions).items():
        builder = builder.config(k, v)
    return builder
