"""Where jobs keep what they write, and how iterative jobs cut lineage.

Iterative jobs (PageRank, k-means, reachability) and jobs that write tables
need a folder every executor can read.  That folder is the session's
``spark.checkpoint.dir``; when a session has none and runs in local mode a
fresh temporary folder is used, and on a cluster the job refuses to guess.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set up on the context.

    ``SparkContext.setCheckpointDir`` is only called when the context has no
    checkpoint folder yet.  In local mode with no setting at all, a new
    temporary folder is taken; on a cluster that is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current is not None:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tessera-checkpoint-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per Spark context.

    Python functions that run in tasks import their modules from the sent
    archive, so the package need not be installed on the executors.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tessera_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="tessera-package-"), "tessera_package"),
        "zip",
        root_dir=os.path.dirname(package),
        base_dir=os.path.basename(package),
    )
    sc.addPyFile(archive)
    sc._tessera_shipped = True


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint so later rounds start from it.

    The checkpoint lands in the shared checkpoint folder, so a lost executor
    does not force a recomputation of earlier rounds.  The frame is persisted
    first, so the checkpoint write does not recompute it.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist(blocking=False)
    return out


def cache(df: DataFrame) -> DataFrame:
    """Keep a frame reused across rounds in memory, spilling to disk."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Jobs run inside hand rows to Python in batches of about ``size`` bytes.

    By default a batch holds up to 64 MB outside the heap, and so does its
    copy in Python, in every task at once.  The session's own setting is back
    afterwards.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.getAll.get(key)
    spark.conf.set(key, str(size))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def default_parallelism(spark: SparkSession) -> int:
    """Number of partitions to hash-partition iterative state into."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return max(1, spark.sparkContext.defaultParallelism)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet to ``path`` and return the written table.

    A written table is the lineage cut of choice for state that is also a
    result: it survives executor loss and can be resumed from.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders and globs as they are, a single file as a glob."""
    if any(ch in path for ch in "*?[{") or is_directory(spark, path):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Spread ``df`` over all cores when its scan has fewer partitions than the cluster has cores.

    Large inputs arrive in many file splits and pass through unchanged; a
    small table stored as one row group would otherwise be tokenised or
    parsed by a single task.  Without ``cols`` rows are dealt round-robin, so
    a value repeated in many rows cannot pile up in one task.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *cols) if cols else df.repartition(target)


def new_attempt(folder: str) -> str:
    """A fresh sub-folder of ``folder`` for one attempt at writing a result.

    Results that may be rewritten after a failure (a streaming batch run
    again, a resumed iteration) go to a new attempt folder each time, so no
    earlier output is ever deleted; names sort by time, and readers take the
    latest complete attempt.
    """
    return f"{folder.rstrip('/')}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The latest complete attempt folder (one holding ``_SUCCESS``) of ``folder``, if any."""
    for name in sorted(list_subdirs(spark, folder), reverse=True):
        if name.startswith("attempt=") and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder.rstrip('/')}/{name}"
    return None


def fingerprint(df: DataFrame) -> str:
    """A short text that equal tables share, whatever the order of their rows."""
    rows, total = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"{rows}:{total}"


def claim_folder(spark: SparkSession, folder: str, settings: str) -> None:
    """Note the settings that a resumable folder belongs to; raise if it belongs to others."""
    noted = complete_attempt(spark, f"{folder.rstrip('/')}/settings")
    if noted is None:
        one = spark.range(1).select(F.lit(settings).alias("settings"))
        one.write.parquet(new_attempt(f"{folder.rstrip('/')}/settings"))
    elif spark.read.parquet(noted).first()[0] != settings:
        raise ValueError(f"{folder} holds the rounds of a run with other settings or input; use another folder")
