"""Shared first steps of the jobs: read the log, decode, merge, build histories.

The decoded log feeds several branches of every downstream plan (block
summaries joined back, neighbours), and so do the accepted events wherever
histories are built from them. Those are written once with a reliable
checkpoint to the session's shared checkpoint folder, which cuts lineage (a
lost executor recomputes from the written table, not from the raw log) and
keeps the later plans small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlens.operators import history, records
from custlens.session import apply_job_settings, ensure_checkpoint_dir
from custlens.sources.log import read_log
from custlens.sources.tables import read_table


def log(spark: SparkSession, folder: str) -> DataFrame:
    """The update log table of ``folder``."""
    apply_job_settings(spark)
    return read_log(spark, folder)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any table of ``folder`` by name."""
    apply_job_settings(spark)
    return read_table(spark, folder, name)


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back."""
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def decoded(spark: SparkSession, folder: str, keep: bool = True) -> DataFrame:
    """Distinct records decoded.

    ``keep`` writes them once to the shared checkpoint folder, for plans that
    read them in several branches. Without it Catalyst prunes columns and
    filters topics at the scan.
    """
    found = records.decode(log(spark, folder))
    return materialize(spark, found) if keep else found


def located(spark: SparkSession, folder: str) -> DataFrame:
    """Places, times and keys of distinct records, for reports that need no event."""
    return records.located(log(spark, folder))


def accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events for reports that need no arrival order."""
    return records.accepted_events(decoded(spark, folder, keep=False))


def merged(spark: SparkSession, folder: str, keep: bool = False) -> DataFrame:
    """Accepted events in arrival order; ``keep`` writes them once for plans
    that read them in several branches."""
    m = records.merge_updates(decoded(spark, folder))
    return materialize(spark, m) if keep else m


def versions(spark: SparkSession, folder: str, order: str = "arrival") -> tuple[DataFrame, DataFrame]:
    """Accepted events (written once, since both outputs read them) and the
    version table built from them."""
    m = merged(spark, folder, keep=True)
    return m, history.versions(m, order=order)
