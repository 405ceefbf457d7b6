"""Order-dependent operators that stay parallel under skewed groups.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; a
key that holds a third of the log would then be sorted by a single core.
The helpers here split each group into blocks of a column that is monotone
in the sort order (an offset block, a minute of time), work inside each
block with ordinary windows, and stitch the blocks together through a small
per-block summary table: row counts become a prefix sum, and the first and
last row of each block supply neighbours across block edges. Block windows
and the summary aggregate share one hash partitioning, so the large side is
exchanged once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default block sizes: 65,536 offsets, or one minute of record time.
OFFSET_BLOCK = 1 << 16
MINUTE_MS = 60_000
# Rows of one group that a single task sorts with ease.
ROWS_PER_TASK = 1_000_000


def offset_block(offset: Column | str, size: int = OFFSET_BLOCK) -> Column:
    c = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(c / F.lit(size))


def time_block(ts: Column | str, size_ms: int = MINUTE_MS) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_millis(c) / F.lit(size_ms))


def running_max(df: DataFrame, group_cols: Sequence[str], order_col: str,
                value_col: str, out_col: str, block: Column | None = None,
                exclusive: bool = False) -> DataFrame:
    """Running maximum of ``value_col`` per group in ``order_col`` order.

    With ``exclusive`` the current row is left out (null for the first row).
    ``block`` must be monotone in ``order_col``; it defaults to offset blocks.
    """
    group_cols = list(group_cols)
    blk = block if block is not None else offset_block(order_col)
    frame_end = -1 if exclusive else Window.currentRow
    w_in = (Window.partitionBy(*group_cols, "_blk").orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, frame_end))
    df = df.withColumn("_blk", blk).withColumn("_in", F.max(value_col).over(w_in))
    blocks = df.groupBy(*group_cols, "_blk").agg(F.max(value_col).alias("_bmax"))
    w_blocks = (Window.partitionBy(*group_cols).orderBy("_blk")
                .rowsBetween(Window.unboundedPreceding, -1))
    carry = blocks.select(*group_cols, "_blk", F.max("_bmax").over(w_blocks).alias("_carry"))
    out = df.join(carry, [*group_cols, "_blk"], "left")
    return out.withColumn(out_col, F.greatest("_in", "_carry")).drop("_blk", "_in", "_carry")


def large_groups(df: DataFrame, group_cols: Sequence[str], most: int | None = None) -> DataFrame:
    """Groups of more than ``most`` rows, by default ``ROWS_PER_TASK``.

    They are at most one for every ``most`` rows of the table, so their list is small.
    """
    return (df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > (ROWS_PER_TASK if most is None else most)).select(*group_cols))


def sequence(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
             block: Column, number_col: str | None = None,
             prev_cols: Sequence[str] = (), next_cols: Sequence[str] = (),
             prefix_prev: str = "prev_", prefix_next: str = "next_",
             large: DataFrame | None = None) -> DataFrame:
    """Number rows 1, 2, ... per group in order, and fetch neighbour values.

    Every group is split into blocks, or only those that ``large`` lists (see
    ``large_groups``): where most groups are small, their blocks would be about
    as many as their rows.

    ``block`` must be non-decreasing along ``order_cols`` within a group
    and must not be null; group columns must not be null. ``prev_cols`` and
    ``next_cols`` name columns whose values on the previous and next row are
    added as ``prefix_prev + name`` and ``prefix_next + name`` (null at the
    ends of a group).
    """
    group_cols = list(group_cols)
    keys = [*group_cols, "_blk"]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    if large is None:
        df = df.withColumn("_blk", block)
    else:
        listed = F.broadcast(large.select(*group_cols, F.lit(True).alias("_large")))
        df = df.join(listed, group_cols, "left").withColumn("_blk", F.when(F.col("_large"), block)).drop("_large")
    df = df.withColumn("_rn", F.row_number().over(w))
    for c in prev_cols:
        df = df.withColumn(f"_lag_{c}", F.lag(c).over(w))
    for c in next_cols:
        df = df.withColumn(f"_lead_{c}", F.lead(c).over(w))

    aggs = [F.max("_rn").alias("_n")]
    if prev_cols:
        aggs.append(F.max_by(F.struct(*prev_cols), "_rn").alias("_last"))
    if next_cols:
        aggs.append(F.min_by(F.struct(*next_cols), "_rn").alias("_first"))
    split = df if large is None else df.where(F.col("_blk").isNotNull())
    blocks = split.groupBy(*keys).agg(*aggs)

    wb = Window.partitionBy(*group_cols).orderBy("_blk")
    sel = [*keys, "_n",
           F.coalesce(F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0)).alias("_base")]
    if prev_cols:
        sel.append(F.lag("_last").over(wb).alias("_prev_last"))
    if next_cols:
        sel.append(F.lead("_first").over(wb).alias("_next_first"))
    summary = blocks.select(*sel)

    # Rows of groups left whole have no block to look up.
    out = df.join(summary, keys, "inner" if large is None else "left")
    if number_col:
        base = F.coalesce("_base", F.lit(0))
        out = out.withColumn(number_col, (base + F.col("_rn")).cast("bigint"))
    for c in prev_cols:
        out = out.withColumn(prefix_prev + c, F.when(F.col("_rn") == 1, F.col("_prev_last")[c])
                             .otherwise(F.col(f"_lag_{c}")))
    for c in next_cols:
        out = out.withColumn(prefix_next + c, F.when(F.col("_rn") == F.col("_n"),
                                                     F.col("_next_first")[c])
                             .otherwise(F.col(f"_lead_{c}")))
    drop = ["_blk", "_rn", "_n", "_base", "_prev_last", "_next_first",
            *[f"_lag_{c}" for c in prev_cols], *[f"_lead_{c}" for c in next_cols]]
    return out.drop(*[c for c in drop if c in out.columns])


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows over all shuffle partitions by ``columns``, however few bytes they have.

    For steps that make large rows out of small ones, where the size of the input
    would put most of the work in a few tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def trailing_window(df: DataFrame, group_cols: Sequence[str], ts_ms_col: str,
                    window_ms: int, compute, chunk_ms: int = 86_400_000) -> DataFrame:
    """Evaluate trailing time-range window functions in bounded chunks.

    Rows are split per group into ``chunk_ms`` chunks of time; each chunk also
    receives, as read-only halo rows, the previous chunk's rows that lie
    within ``window_ms`` of its start, which is everything a trailing window
    of that length can reach. ``compute(frame, order_spec, range_spec)``
    returns ``frame`` with columns added, using ``order_spec`` (rows of the
    group-chunk ordered by time) and ``range_spec`` (the same with a
    ``[-window_ms, 0]`` range frame).
    Only the chunk's own rows are returned, so one long or dense series never
    lands whole in one task.
    """
    if chunk_ms < window_ms:
        raise ValueError("chunk_ms must be at least window_ms")
    group_cols = list(group_cols)
    t = F.col(ts_ms_col)
    chunk = F.floor(t / F.lit(chunk_ms))
    owned = df.withColumn("_chunk", chunk).withColumn("_own", F.lit(True))
    halo = (df.where(t >= (chunk + 1) * F.lit(chunk_ms) - F.lit(window_ms))
            .withColumn("_chunk", chunk + 1).withColumn("_own", F.lit(False)))
    both = owned.unionByName(halo)
    order_spec = Window.partitionBy(*group_cols, "_chunk").orderBy(ts_ms_col)
    range_spec = order_spec.rangeBetween(-window_ms, 0)
    return compute(both, order_spec, range_spec).where("_own").drop("_chunk", "_own")


def rank_all(df: DataFrame, order_cols: Sequence[Column | str], rank_col: str) -> DataFrame:
    """Number all rows 1, 2, ... in order, without gathering them in one task.

    Rows are split into ranges of the order, which then serve as blocks. The
    ranges are sampled, so they are written once before they are numbered.
    """
    ranged = (df.repartitionByRange(*order_cols)
              .select("*", F.spark_partition_id().alias("_range"), F.lit(0).alias("_all")).checkpoint())
    return sequence(ranged, ["_all"], order_cols, F.col("_range"), rank_col).drop("_all", "_range")
