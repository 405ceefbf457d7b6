"""Streaming jobs: final state equals the batch result across batch splits
and a restart from the checkpoint."""

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
from reference import rows_of
from custlens.plans import profiles


def _split_table(src: str, dest_dir: str, column: str, bounds, files_now: int):
    """Write ``src`` as files split by ``column`` ranges; return the pending ones.

    Only the first ``files_now`` files are written; the rest are returned as
    (path, table) pairs to write later, as if they arrived after a restart.
    """
    table = pq.read_table(src)
    os.makedirs(dest_dir, exist_ok=True)
    edges = [None, *bounds, None]
    parts = []
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        mask = None
        if lo is not None:
            mask = pc.greater_equal(table[column], lo)
        if hi is not None:
            m2 = pc.less(table[column], hi)
            mask = m2 if mask is None else pc.and_(mask, m2)
        part = table if mask is None else table.filter(mask)
        parts.append((os.path.join(dest_dir, f"part-{i:03d}.parquet"), part))
    for path, part in parts[:files_now]:
        pq.write_table(part, path)
        time.sleep(0.05)
    return parts[files_now:]


def _write(pending):
    for path, part in pending:
        pq.write_table(part, path)
        time.sleep(0.05)


def _stage_log(small, files_now=2):
    root = tempfile.mkdtemp(prefix="run-")
    pending = _split_table(os.path.join(small, "update_log.parquet"),
                           os.path.join(root, "update_log.parquet"), "offset", [40, 90, 140],
                           files_now)
    return root, pending


def _same(a, b, cols=None):
    cols = cols or a.columns
    assert rows_of(a.collect(), cols) == rows_of(b.select(*cols).collect(), cols)


def _log_of(spark, rows, files=1):
    """A log folder whose files hold the rows in order, one stream batch each."""
    from builders import log_df

    root = tempfile.mkdtemp(prefix="run-")
    size = -(-len(rows) // files)
    for low in range(0, len(rows), size):
        log_df(spark, rows[low:low + size]).coalesce(1).write.mode("append").parquet(
            os.path.join(root, "update_log.parquet"))
        time.sleep(0.05)
    return root


GOOD = b'{"$type":"NameUpdated","customerId":"c1","name":{"firstName":"A","lastName":"B"}}'


def test_profiles_are_streamed_row_by_row(spark, workdir, monkeypatch):
    """Thousands of large profiles in one block of the vectorized reader exceed any memory."""
    from builders import at
    from custlens.streaming import shared as job

    root, seen, write = _log_of(spark, [("c1", GOOD, "name-updates", 0, 0, at(12))]), [], job.sinks.write_version

    def watched(batch, path, number):
        # The session that opened the source sets how its files are read.
        seen.append(spark.conf.get("spark.sql.parquet.enableVectorizedReader"))
        write(batch, path, number)

    monkeypatch.setattr(job.sinks, "write_version", watched)
    job.run_shared_phone_stream(spark, f"{root}/update_log.parquet", workdir)
    assert seen and set(seen) == {"false"}
    assert spark.conf.get("spark.sql.parquet.enableVectorizedReader") == "true"


def test_growing_rows_are_written_in_row_groups_of_normal_size(spark, workdir):
    from pathlib import Path

    from custlens.sources import sinks

    # Made-up text that hardly compresses: rows of 64 bytes at first, of 38 kB at last.
    rows = spark.range(0, 600, 1, 1).selectExpr(
        "id", "array_join(transform(sequence(0, id), x -> sha2(concat(id, '-', x), 256)), '') AS value")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("parquet.block.size", str(1 << 20))
    try:
        sinks.write_table(rows, f"{workdir}/grown", large_rows=True)
    finally:
        conf.unset("parquet.block.size")
    (path,) = Path(workdir, "grown").glob("*.parquet")
    groups = pq.ParquetFile(path).metadata
    assert groups.num_rows == 600
    assert max(groups.row_group(i).total_byte_size for i in range(groups.num_row_groups)) < 3 << 20
