"""Published tables: written whole, then made visible.

Every write goes to a new folder.  Spark's committer writes ``_SUCCESS`` only
after all files are in place, and readers only use folders that have it, so a
reader never sees a half-written table and a failed or stopped job leaves
nothing visible.  Nothing is deleted: an overwrite publishes a newer version
of a slot, an append publishes one more batch.

Layout under a table folder::

    <table>/<slot>/v=<stamp>/...   overwrite: the newest committed version wins
    <table>/batch=<stamp>/...      append: every committed batch counts
    <table>/n=<number>/v=<stamp>/bucket=<b>/...   keyed state: the newest contents of each bucket count
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from gaffer.session import fresh_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on whatever file system it names."""
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _stamp() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _committed(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            marker = spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(st.getPath().toString())
    return sorted(out)


def overwrite(df: DataFrame, table: str, slot: str = "all", partition_by: list[str] | None = None) -> str:
    """Publish ``df`` as the new version of ``slot``; returns the version folder."""
    path = f"{table.rstrip('/')}/{slot}/v={_stamp()}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_version(spark: SparkSession, table: str, slot: str = "all", schema=None) -> DataFrame | None:
    """The newest committed version of ``slot``, or None."""
    versions = _committed(spark, f"{table.rstrip('/')}/{slot}", "v=")
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(versions[-1])


def write_buckets(df: DataFrame, table: str, number: int) -> None:
    """Publish new contents of some buckets of a table; ``df`` has a column ``bucket``, and other buckets stay.

    ``number`` orders the writes.  A write that is repeated after a stop, with the
    same number, replaces the first.
    """
    df.write.partitionBy("bucket").parquet(f"{table.rstrip('/')}/n={number:012d}/v={_stamp()}")


def read_buckets(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest contents of every bucket, or those from before write ``before``."""
    newest: dict[str, str] = {}
    fs, p = _fs(spark, table)
    numbers = sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []
    for number in numbers:
        if before is None or int(number.removeprefix("n=")) < before:
            for version in _committed(spark, f"{table.rstrip('/')}/{number}", "v=")[-1:]:
                folders = [s.getPath() for s in fs.listStatus(_fs(spark, version)[1]) if s.isDirectory()]
                newest |= {f.getName(): f.toString() for f in folders}
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*newest.values())


def append(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Publish ``df`` as one more batch of an append-only table."""
    path = f"{table.rstrip('/')}/batch={_stamp()}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_batches(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """All committed batches of an append-only table, or None when there are none.

    Pass the table's ``schema`` so that empty batches (no files) read cleanly.
    """
    batches = _committed(spark, table, "batch=")
    if not batches:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    # One scan of all batches, so the plan stays the same size however many there are.
    return reader.option("basePath", table).parquet(*batches).drop("batch")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to a new folder under the shared one and read it back.

    It is computed once however often it is used, and outlives lost executors.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
