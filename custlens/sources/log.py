"""The keyed, partitioned update log in its export schema.

A log row is ``key, value, topic, partition, offset, timestamp,
timestampType``. Rows that agree on ``(topic, partition, offset)`` are copies
of one record; every job counts a record once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens import schemas
from custlens.sources.tables import read_table

# The three topics that carry customer updates.
UPDATE_TOPICS = ("name-updates", "email-updates", "phone-updates")

RECORD_ID = ["topic", "partition", "offset"]


def read_log(spark: SparkSession, folder: str, table: str = "update_log") -> DataFrame:
    """Batch read of the log table in ``folder``."""
    return read_table(spark, folder, table)


def read_log_stream(spark: SparkSession, source: str | DataFrame,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of log files under a path, from the earliest file.

    A streaming DataFrame in the log schema, such as one that reads live topics,
    is taken as it is.
    """
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.schema(schemas.LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def select_topics(log: DataFrame, topics=UPDATE_TOPICS) -> DataFrame:
    """Keep the given topics; the filter reaches the parquet scan."""
    return log.where(F.col("topic").isin(list(topics)))


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record: copies with the same location collapse.

    ``dropDuplicates`` plans as a partial plus final aggregate, so a record
    copied many times is reduced on the map side before the shuffle.
    """
    return log.dropDuplicates(RECORD_ID)


def utf8_text(col: Column | str) -> Column:
    """Binary as UTF-8 text, or null when null or not valid UTF-8."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_validate_utf8(c.cast("string"))

