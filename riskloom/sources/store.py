"""Writing and reading the layered stores (bronze, silver, gold, scores, history).

Monthly layers are Parquet datasets partitioned by a date column and written
with dynamic partition overwrite, so a rerun replaces exactly the months it
touches and leaves every other month alone.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from importlib import resources

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``; the session's owner must set it to a
    folder every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir must name a shared folder for job outputs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for one job's stores."""
    return os.path.join(shared_dir(spark), "riskloom", *parts)


def source_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder under the shared folder for stores derived from one source folder."""
    return job_dir(spark, *parts, source_key(spark, data_dir))


def source_key(spark: SparkSession, data_dir: str) -> str:
    """Short name of a source folder, the same whichever folder the session was started in.

    Only the file system knows whether a path is complete.
    """
    whole = _file_system(spark, data_dir).makeQualified(_path(spark, data_dir)).toString()
    return hashlib.sha1(whole.encode()).hexdigest()[:12]




def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop file system; a failing file system raises its own error."""
    return _file_system(spark, path).exists(_path(spark, path))


def write_partition(df: DataFrame, path: str, partition: list[str] | None = None, **values) -> None:
    """Replace one partition, named by its column values, with the rows of ``df``.

    Without rows the partition is stored empty, so rows that the source has
    lost do not stay. ``partition`` names further partition columns inside it.
    """
    folder = os.path.join(path, *(f"{name}={value}" for name, value in values.items()))
    writer = df.drop(*values).write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*partition) if partition else writer).parquet(folder)


def write_months(df: DataFrame, path: str, partition: str = "snapshot_date") -> None:
    """Replace a whole store, one folder per month; months that ``df`` lacks go.

    Rows are gathered by month first, and large months are split, so neither
    many small files nor one long task come of it.
    """
    (df.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", 1_000_000).partitionBy(partition).parquet(path))


def write_snapshot(df: DataFrame, path: str, partition: str | list[str] = "snapshot_date") -> None:
    """Replace the partitions present in ``df`` and leave the others in place."""
    parts = [partition] if isinstance(partition, str) else list(partition)
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts)
     .parquet(path))


def replace_partitions(df: DataFrame, path: str, partition: str = "snapshot_date") -> None:
    """Replace the partitions present in ``df``, which may hold rows read from ``path`` itself.

    The new rows are written beside the store first. If the job stops while
    partitions are replaced, ``finish_replacement`` completes it from there.
    """
    spark, change = df.sparkSession, f"{path}_changes/{uuid.uuid4().hex}"
    df.write.parquet(change)
    write_snapshot(spark.read.schema(df.schema).parquet(change), path, partition)
    _file_system(spark, change).delete(_path(spark, change), True)


def _unfinished(spark: SparkSession, path: str) -> list[str]:
    """Complete sets of new rows beside the store that a stopped job has left, oldest first."""
    folder = f"{path}_changes"
    if not exists(spark, folder):
        return []
    left = sorted((s.getModificationTime(), s.getPath().toString())
                  for s in _file_system(spark, folder).listStatus(_path(spark, folder)))
    return [change for _, change in left
            if exists(spark, f"{change}/_SUCCESS") and not exists(spark, f"{change}/_SETTLED")]


def finish_replacement(spark: SparkSession, path: str, partition: str = "snapshot_date", apply: bool = True) -> None:
    """Put the rows in place that a stopped ``replace_partitions`` has left; with ``apply`` off, only forget them."""
    for change in _unfinished(spark, path):
        if apply:
            write_snapshot(spark.read.parquet(change), path, partition)
        _file_system(spark, change).create(_path(spark, f"{change}/_SETTLED")).close()


def write_store(df: DataFrame, path: str, max_rows: int = 50000,
                partition: str | None = None) -> None:
    """Replace a whole store, capping rows per file."""
    w = df.write.mode("overwrite").option("maxRecordsPerFile", max_rows)
    if partition:
        w = w.partitionBy(partition)
    w.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV export (one folder of part files)."""
    df.write.mode("overwrite").option("header", True).csv(path)




def read_partitioned(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a date-partitioned store back with the column order and types of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def scan_first_available(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the first store that exists among ``paths``; raise if none does."""
    for p in paths:
        if exists(spark, p):
            return spark.read.parquet(p)
    raise FileNotFoundError(f"none of the stores exists: {paths}")




def source_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the size and modification time of every file under ``paths`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1()
    for p in sorted(paths):
        jpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = jpath.getFileSystem(conf)
        it = fs.listFiles(jpath, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        h.update("\n".join(sorted(entries)).encode())
    return h.hexdigest()[:16]


def rules_version() -> str:
    """Hash of the modules that define derived tables, so that a changed rule builds a new table."""
    digest = hashlib.sha1()
    package = resources.files("riskloom")
    for part in ("functions", "operators"):
        for module in sorted(package.joinpath(part).iterdir(), key=lambda m: m.name):
            if module.name.endswith(".py"):
                digest.update(module.read_bytes())
    digest.update(package.joinpath("schema.py").read_bytes())
    return digest.hexdigest()[:8]


def publish(spark: SparkSession, built: str, target: str) -> None:
    """Move a finished folder to ``target``; if another session has published there first, its table stays."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source = jvm.org.apache.hadoop.fs.Path(built)
    never_over = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), conf)
    try:
        context.rename(source, jvm.org.apache.hadoop.fs.Path(target), never_over)
    except Py4JJavaError:
        if not exists(spark, target + "/_SUCCESS"):
            raise
        context.delete(source, True)


def materialized(spark: SparkSession, name: str, sources: list[str], build, partition: str | None = None):
    """Read a derived table stored for exactly these source files, building it first if needed.

    The table is written under the shared folder, keyed by a fingerprint of
    the sources and of the rules, into a fresh folder that is then renamed
    into place, so a reader never sees a half-written table and changed
    sources or rules get a new one.
    """
    target = job_dir(spark, "materialized", name, f"{source_fingerprint(spark, sources)}-{rules_version()}")
    df = build()
    if not exists(spark, target + "/_SUCCESS"):
        tmp = target + "-" + uuid.uuid4().hex
        w = df.write.mode("overwrite")
        if partition:
            w = w.partitionBy(partition)
        w.parquet(tmp)
        publish(spark, tmp, target)
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)
