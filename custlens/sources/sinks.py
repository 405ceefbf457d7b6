"""Keyed tables written as versioned Parquet folders.

Plain Parquet has no row-level upsert, so a keyed table is a folder of
version partitions (``_version=<n>``). A job writes its own version: a run
takes a new one, a stream batch its batch id. Writing a version replaces
only that version's partition (dynamic partition overwrite), which holds
only what an earlier attempt of the same batch wrote, so a retried batch is
idempotent and nothing else in the table is touched. An empty version leaves no
files, so the columns are also kept in an empty table beside the folder, and a
table without any rows can still be read. Reading takes, per
key, the row of the highest version; ``compact`` rewrites the table as a
single version into a new folder when many have piled up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "_version"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``, on whatever file system it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def _columns_path(path: str) -> str:
    return f"{path}-columns"


def write_version(df: DataFrame, path: str, version: int, partitions: int | None = None) -> None:
    """Write ``df`` as version ``version`` of the table at ``path``."""
    out = df.withColumn(VERSION, F.lit(version).cast("bigint"))
    if partitions:
        out = out.repartition(partitions)
    if not exists(df.sparkSession, _columns_path(path)):
        empty = df.sparkSession.createDataFrame([], out.schema)
        empty.write.mode("ignore").parquet(_columns_path(path))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(VERSION).parquet(path))


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(spark.read.parquet(_columns_path(path)).schema).parquet(path)


def read_latest(spark: SparkSession, path: str, key_cols: Sequence[str],
                up_to_version: int | None = None, from_version: int | None = None) -> DataFrame:
    """Latest row per key across the versions of the table at ``path``."""
    df = _read(spark, path)
    if from_version:
        df = df.where(F.col(VERSION) >= from_version)
    if up_to_version is not None:
        df = df.where(F.col(VERSION) <= up_to_version)
    value_cols = [c for c in df.columns if c not in (*key_cols, VERSION)]
    latest = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.col(VERSION)).alias("_row"))
    return latest.select(*key_cols, *[F.col("_row")[c].alias(c) for c in value_cols])


def read_all(spark: SparkSession, path: str, before_version: int | None = None) -> DataFrame:
    """Every row of every version, optionally only versions before one."""
    df = _read(spark, path)
    if before_version is not None:
        df = df.where(F.col(VERSION) < before_version)
    return df


def _whole_version(version: int, every: int) -> int:
    """The last version before this one that holds the whole state; -1 if none does."""
    return (version - 1) // every * every if version > 0 else -1


def read_state(spark: SparkSession, path: str, key_cols: Sequence[str], before: int,
               every: int = 10) -> DataFrame | None:
    """The state of a stream before batch ``before``; None if nothing was written.

    Every tenth batch writes the whole state, the others what they changed, so at
    most ten versions are read however long the stream has run.
    """
    if before == 0 or not exists(spark, _columns_path(path)):
        return None
    return read_latest(spark, path, key_cols, before - 1, from_version=_whole_version(before, every))


def read_current(spark: SparkSession, path: str, key_cols: Sequence[str], every: int = 10) -> DataFrame | None:
    """The state after the last batch; None if nothing was written."""
    if not exists(spark, path):
        return None
    last = _read(spark, path).agg(F.max(VERSION)).first()[0]
    return None if last is None else read_state(spark, path, key_cols, last + 1, every)


def write_state(changed: DataFrame, path: str, key_cols: Sequence[str], version: int, every: int = 10) -> None:
    """Write the changed rows of a state, or all rows if it is the turn of this batch."""
    known = read_state(changed.sparkSession, path, key_cols, version, every)
    if known is not None and version % every == 0:
        changed = changed.unionByName(known.join(changed.select(*key_cols), list(key_cols), "left_anti"))
    write_version(changed, path, version)


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] = (), large_rows: bool = False) -> None:
    """Write ``df`` as a new table at ``path``; an existing table there is an
    error, never replaced.

    With ``large_rows`` the Parquet writer checks how much it holds from the first row
    on and every ten rows, as single rows can take megabytes. It would else guess from
    small first rows that thousands more fit, and write one row group that no two
    tasks can share.
    """
    w = df.write.mode("errorifexists").format(fmt)
    if large_rows:
        w = w.option("parquet.page.size.row.check.min", "1").option("parquet.page.size.row.check.max", "10")
    if fmt == "csv":
        w = w.option("header", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add the rows of ``df`` to the table at ``path``, new or not."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def append_new(df: DataFrame, path: str, key_cols: Sequence[str]) -> None:
    """Add the rows of ``df`` whose keys the table at ``path`` does not hold yet."""
    if exists(df.sparkSession, path):
        known = df.sparkSession.read.schema(df.schema).parquet(path).select(*key_cols)
        df = df.join(known, list(key_cols), "left_anti").select(*df.columns)
    df.write.mode("append").parquet(path)


def compact(spark: SparkSession, path: str, key_cols: Sequence[str], target: str,
            version: int = 0) -> DataFrame:
    """Write the latest row per key of the table at ``path`` to ``target`` as
    one version, and return the compacted table.

    The source is left untouched (a table cannot be rewritten while it is
    read); point readers at ``target`` once it is written.
    """
    write_version(read_latest(spark, path, key_cols), target, version)
    return read_latest(spark, target, key_cols)
