"""Erasure of customers from the log, the ingest requests and the stored profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import erasure
from custlens.plans import common
from custlens.session import run_folder
from custlens.sources import sinks
from custlens.sources.log import RECORD_ID, utf8_text
from custlens.sources.tables import table_path


def customer_erasure(spark: SparkSession, folder: str, ids: DataFrame | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Write the tables without the rows of erased customers; count what was removed.

    ``ids`` has one column; by default the keys of log records without a value are
    erased. The tables go to ``out_dir`` under their own names, so that every job can
    run on that folder; the given tables are left as they are.
    """
    out_dir = out_dir or run_folder(spark, "erasure")
    log = common.log(spark, folder)
    wanted = common.materialize(
        spark, erasure.ids_to_erase(erasure.deleted_keys(log) if ids is None else ids))
    known = erasure.held_if_few(wanted)
    # For each table: what names its customers, what tells its rows apart, and its count.
    parts = {
        "update_log": ([utf8_text("key"), erasure.json_customer(utf8_text("value"))],
                       RECORD_ID, "log_records"),
        "ingest_requests": ([erasure.json_customer(F.col("body"))], ["request_id"], "requests"),
        "profile_snapshot": ([F.col("customer_key"), F.col("customerId")], ["customer_key"], "profiles"),
    }
    report = wanted
    for name, (named, row_id, count) in parts.items():
        table = common.table(spark, folder, name)
        sinks.write_table(erasure.remaining_rows(table, named, known), table_path(out_dir, name))
        removed = erasure.removed_rows(table, named, row_id, known, count)
        report = report.join(removed, "customer_id", "left")
    return report.na.fill(0)
