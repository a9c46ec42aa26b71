"""Where job outputs live, and how they are committed.

Outputs go under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage. When the
session names none, a folder under the SQL warehouse is registered instead.

Tables are written as *versions* and *commits*, never rewritten in place:

* A **versioned table** (:func:`write_version`, :func:`read_latest`) gets a new
  sub-folder on every write. Spark's committer writes ``_SUCCESS`` after all
  data files, so a version is complete exactly when that marker exists, and a
  reader never sees a half-written version. Rerunning a job yields a new
  version that replaces the old one for readers.
* An **append-only table** (:func:`append_commit`, :func:`read_commits`) is
  the union of its complete commits; upserts write only the new rows.

All listing goes through the Hadoop FileSystem API, so the same code works on
local disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def work_root(spark: SparkSession) -> str:
    """The shared folder for this library's outputs.

    Reads ``spark.checkpoint.dir``; only when it is unset registers a folder
    under the warehouse as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
        if not sc.master.startswith("local[") and sc.master != "local" and _fs(spark, root)[1].getScheme() == "file":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() writes under the context's folder; align it.
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job: never reused, never cleared."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/scanflow/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Sub-folder names of ``path`` (empty when it does not exist)."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file; used to mark a folder complete after its contents."""
    jpath, fs = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def _next_name(prefix: str) -> str:
    # Zero-padded milliseconds sort in time order; the suffix makes concurrent
    # writers distinct.
    return f"{prefix}={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(
    df: DataFrame, table_dir: str, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``."""
    path = f"{table_dir.rstrip('/')}/{_next_name('version')}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    for name in reversed(list_children(spark, table_dir)):
        path = f"{table_dir.rstrip('/')}/{name}"
        if name.startswith("version=") and is_complete(spark, path):
            return path
    return None


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """The newest complete version. A ``schema`` keeps the types of columns that the table is partitioned by."""
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.option("basePath", path).parquet(path)


def append_commit(
    df: DataFrame, table_dir: str, partition_by: list[str] | None = None
) -> str:
    """Add ``df`` as one more commit of an append-only table."""
    path = f"{table_dir.rstrip('/')}/{_next_name('commit')}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def committed_paths(spark: SparkSession, table_dir: str) -> list[str]:
    out = []
    for name in list_children(spark, table_dir):
        path = f"{table_dir.rstrip('/')}/{name}"
        if name.startswith("commit=") and is_complete(spark, path):
            out.append(path)
    return out


def read_commits(
    spark: SparkSession, table_dir: str, schema=None
) -> DataFrame | None:
    """Union of all complete commits, or None for a table never written."""
    paths = committed_paths(spark, table_dir)
    if not paths:
        if schema is None:
            return None
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", table_dir).parquet(*paths).drop("commit")


# --------------------------------------------------------------------------
# per-epoch outputs of streaming queries
#
# foreachBatch runs at least once per micro-batch: after a failure Spark
# replays the epoch. Each attempt writes a new folder
# ``epoch=<id>/attempt=<uuid>``; readers take one complete attempt per epoch,
# so a replay never duplicates rows and nothing is rewritten in place.


def write_epoch(df: DataFrame, table_dir: str, epoch: int, partition_by: list[str] | None = None) -> str:
    path = f"{table_dir.rstrip('/')}/epoch={int(epoch):012d}/attempt={uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _complete_attempt(spark: SparkSession, epoch_dir: str) -> str | None:
    """One complete attempt of an epoch (the first in name order)."""
    for attempt in list_children(spark, epoch_dir):
        path = f"{epoch_dir}/{attempt}"
        if attempt.startswith("attempt=") and is_complete(spark, path):
            return path
    return None


def complete_epochs(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """epoch -> path of one complete attempt."""
    base = table_dir.rstrip("/")
    found = {int(name.split("=", 1)[1]): _complete_attempt(spark, f"{base}/{name}")
             for name in list_children(spark, base) if name.startswith("epoch=")}
    return {epoch: path for epoch, path in found.items() if path}


def epoch_done(spark: SparkSession, table_dir: str, epoch: int) -> bool:
    return _complete_attempt(spark, f"{table_dir.rstrip('/')}/epoch={int(epoch):012d}") is not None


def read_epochs(
    spark: SparkSession, table_dir: str, schema, before: int | None = None, upto: int | None = None
) -> DataFrame:
    """All complete epochs (or only those < before or <= upto) in one scan, with an ``epoch`` column."""
    from pyspark.sql import functions as F

    paths = [path for epoch, path in sorted(complete_epochs(spark, table_dir).items())
             if (before is None or epoch < before) and (upto is None or epoch <= upto)]
    names = spark.createDataFrame([], schema).columns
    if not paths:
        return spark.createDataFrame([], schema).withColumn("epoch", F.lit(0).cast("long"))
    read = spark.read.schema(schema).option("basePath", table_dir).parquet(*paths)
    return read.select(*names, F.col("epoch").cast("long").alias("epoch"))
