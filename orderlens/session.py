"""Session-level helpers: the shared work folder and small scalar actions."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, model bundles or streaming
    checkpoints put them under this folder so that every executor can read
    them back after a failure, and a later session finds saved bundles. The
    setting is read from the session, never invented here; a checkpoint
    folder set on the context (which Spark suffixes per application) is
    used only when the setting is absent.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/orderlens/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it is absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def files_version(spark: SparkSession, folder: str, names: tuple[str, ...]) -> str:
    """A digest that changes when the files of the named tables in ``folder`` change.

    It covers each table's change time, size and number of files, so it costs
    one listing whatever the tables hold.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    seen = []
    for status in fs.listStatus(hpath):
        name = str(status.getPath().getName())
        if name.split(".")[0] in names:
            held = fs.getContentSummary(status.getPath())
            seen.append((name, status.getModificationTime(), held.getLength(), held.getFileCount()))
    return hashlib.sha1(repr(sorted(seen)).encode()).hexdigest()[:16]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (metadata) through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def scalar(df: DataFrame):
    """Run a one-row, one-column aggregate and return its value.

    Used for table-wide scalars (a row count, a cut position) that later
    stages compare against; only that single value reaches the driver.
    """
    row = df.first()
    return None if row is None else row[0]


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return a frame reading it back.

    Jobs that scan a derived table several times (profiles, splits, model
    fits) use this so each pass reads stored columns instead of recomputing
    the joins, and so a lost executor does not replay the whole lineage.
    One write computes the plan once, unlike an eager RDD checkpoint, and
    later scans prune columns and push filters into the files.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Used for dimension tables whose size is bounded by their domain (postcode
    prefixes, category names): the count confirms the bound on the actual
    data, and beyond it the join is left to adaptive execution, which picks
    a shuffle join and splits skewed keys.
    """
    from pyspark.sql import functions as F

    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
