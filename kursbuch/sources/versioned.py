"""Tables kept as immutable versions in a folder.

A table folder holds one sub-folder per write, ``step=<n>``.  A write always
goes to a new step, so nothing is overwritten or deleted, and a step becomes
part of the table only once Spark's job commit has written its ``_SUCCESS``
marker: a write that fails half-way leaves no visible data, and a rerun simply
writes the next step.

Three kinds of table use the layout:

- replaced tables: the newest complete step is the whole table;
- merged tables, partitioned by a key such as the month: a write rewrites only
  the partitions it touches.  After it, a small list of all partitions and the
  step that holds each is published below ``_partitions``; the newest list is
  the table.  A partition that a write leaves without rows is not on it;
- appended tables: the rows of all steps together are the table.  Ten folders
  of about one size are joined into a larger one, ``joined=<first>-<last>``,
  so that a table of n writes is read from some 10 * log10(n) folders and each
  row is written again log10(n) times.

Old folders stay until an operator removes them (they are also the history for
a rollback).  One job at a time may write to a table.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_STEP = re.compile(r"/step=(\d+)(?:/|$)")
_FOLDER = re.compile(r"/(?:step|joined)=(\d+)(?:-(\d+)-\w+)?/_SUCCESS$")
FOLDERS_TO_JOIN = 10


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, jvm = _fs(spark, pattern)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern))
    return [] if found is None else [str(s.getPath().toString()) for s in found]


def complete_steps(spark: SparkSession, table_dir: str) -> list[int]:
    """Steps of the table whose write has committed, ascending."""
    steps = set()
    for p in _glob(spark, f"{table_dir.rstrip('/')}/step=*/_SUCCESS"):
        m = _STEP.search(p)
        if m:
            steps.add(int(m.group(1)))
    return sorted(steps)


def next_step(spark: SparkSession, table_dir: str) -> int:
    """One more than any step folder present, committed or not."""
    seen = [int(m.group(1)) for p in _glob(spark, f"{table_dir.rstrip('/')}/step=*")
            if (m := _STEP.search(p))]
    return max(seen, default=0) + 1


def write_step(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the next step of the table and return the step number."""
    spark = df.sparkSession
    step = next_step(spark, table_dir)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_dir.rstrip('/')}/step={step}")
    return step


def read_replaced(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete step of a replaced table."""
    steps = complete_steps(spark, table_dir)
    if not steps:
        raise FileNotFoundError(f"no committed version of table {table_dir}")
    return spark.read.parquet(f"{table_dir.rstrip('/')}/step={steps[-1]}")


def _appended_folders(spark: SparkSession, table_dir: str) -> list[tuple[int, int, str]]:
    """First and last step and path of the folders that together hold all steps of an appended table, in order."""
    found = [(int(m.group(1)), int(m.group(2) or m.group(1)), p.removesuffix("/_SUCCESS"))
             for p in _glob(spark, f"{table_dir.rstrip('/')}/*=*/_SUCCESS") if (m := _FOLDER.search(p))]
    live: list[tuple[int, int, str]] = []
    for first, last, path in sorted(found, key=lambda f: (f[0], -f[1])):
        if not live or first > live[-1][1]:
            live.append((first, last, path))
    return live


def append_step(df: DataFrame, table_dir: str) -> None:
    """Write ``df`` as the next step of an appended table, then join folders where enough of one size have gathered."""
    spark = df.sparkSession
    write_step(df, table_dir)
    while True:
        live = _appended_folders(spark, table_dir)
        newest = live[-FOLDERS_TO_JOIN:]
        sizes = {len(str(last - first + 1)) for first, last, _ in newest}
        if len(newest) < FOLDERS_TO_JOIN or len(sizes) > 1:
            return
        joined = f"joined={newest[0][0]}-{newest[-1][1]}-{uuid.uuid4().hex[:8]}"
        spark.read.schema(df.schema).parquet(*[path for *_, path in newest]).write.parquet(f"{table_dir.rstrip('/')}/{joined}")


def read_appended(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The rows of all complete steps of an appended table (empty when there are none)."""
    live = _appended_folders(spark, table_dir)
    if not live:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[path for *_, path in live])


def write_merged(df: DataFrame, table_dir: str, key: str, touched: set[str]) -> int:
    """Write the ``touched`` partitions of a merged table; those without a row in ``df`` become empty.

    The write counts once its list of partitions is published, which is the last thing done.
    """
    spark, base = df.sparkSession, table_dir.rstrip("/")
    kept = {v: n for v, n in current_partitions(spark, base).items() if v not in touched}
    step = write_step(df, base, partition_by=[key])
    written = [p.rsplit("=", 1)[1] for p in _glob(spark, f"{base}/step={step}/{key}=*")]
    lines = "".join(f"{n} {v}\n" for v, n in sorted({**kept, **dict.fromkeys(written, step)}.items()))
    fs, jvm = _fs(spark, base)
    path = jvm.org.apache.hadoop.fs.Path
    unfinished = path(f"{base}/_partitions/unfinished-{uuid.uuid4().hex}")
    out = fs.create(unfinished)
    out.write(bytearray(lines.encode()))
    out.close()
    if not fs.rename(unfinished, path(f"{base}/_partitions/step={step}")):
        raise OSError(f"could not publish step {step} of {base}")
    return step


def current_partitions(spark: SparkSession, table_dir: str) -> dict[str, int]:
    """For a merged table: partition value -> step that holds its current rows."""
    lists = {int(m.group(1)): p for p in _glob(spark, f"{table_dir.rstrip('/')}/_partitions/step=*") if (m := _STEP.search(p))}
    if not lists:
        return {}
    fs, jvm = _fs(spark, table_dir)
    source = fs.open(jvm.org.apache.hadoop.fs.Path(lists[max(lists)]))
    lines = jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8").splitlines()
    source.close()
    return {value: int(step) for step, value in (line.split(" ", 1) for line in lines)}


def read_merged(spark: SparkSession, table_dir: str, key: str, schema: str,
                only: set[str] | None = None) -> DataFrame:
    """Current rows of a merged table, optionally only the given partitions.

    Reads exactly one folder per partition, so the scan touches no stale data.  ``schema`` is the table's DDL schema without
    the partition columns; the partition column is restored as a string.
    """
    latest = current_partitions(spark, table_dir)
    if only is not None:
        latest = {v: s for v, s in latest.items() if v in only}
    if not latest:
        return spark.createDataFrame([], f"{schema}, {key} string")
    base = table_dir.rstrip("/")
    paths = [f"{base}/step={s}/{key}={v}" for v, s in sorted(latest.items())]
    df = spark.read.option("basePath", base).schema(f"{schema}, step int, {key} string").parquet(*paths)
    return df.drop("step")
