"""Offset reports on a hand-built log."""

from builders import at, log_df
from pyspark.sql import functions as F

from custlens.operators import logstats


def _log(spark):
    times = {0: [at(9), at(10), at(9, 30), at(11)], 1: [at(8), at(9)], 2: [at(10, 30), at(10, 40)]}
    rows = [("k", b"{}", "t", p, o, ts) for p, tss in times.items() for o, ts in enumerate(tss)]
    return log_df(spark, rows)


def test_messages_since_is_an_offset_difference(spark):
    log = _log(spark)
    since = logstats.parse_zoned_time("2026-03-02 10:00:00 UTC")
    parts = {r["partition"]: (r["start_offset"], r["end_offset"], r["count"])
             for r in logstats.messages_since_report(log, since).collect()}
    assert parts == {0: (1, 4, 3), 1: (-1, 2, 0), 2: (0, 2, 2), None: (None, None, 5)}
    assert logstats.messages_since(log, since).first()["messages"] == 5
    assert log.where(F.col("timestamp") >= at(10)).count() == 4


def test_gaps_and_retries(spark):
    rows = [("a", b"1", "t", 0, 0, at(1)), ("a", b"1", "t", 0, 1, at(2)),
            ("b", b"2", "t", 0, 4, at(3)), ("b", b"2", "t", 0, 7, at(4)),
            (None, b"2", "t", 0, 8, at(5)), (None, b"2", "t", 0, 9, at(6))]
    log = log_df(spark, rows)
    gaps = [(r["after_offset"], r["next_offset"], r["missing"])
            for r in logstats.offset_gaps(log).orderBy("after_offset").collect()]
    assert gaps == [(1, 4, 2), (4, 7, 2)]
    retries = [(r["offset"], r["first_offset"])
               for r in logstats.producer_retries(log).orderBy("offset").collect()]
    assert retries == [(1, 0), (7, 4)]


def test_zoned_time_text(spark):
    got = spark.range(1).select(logstats.parse_zoned_time("2026-03-15 02:00:00 CET")).first()[0]
    assert got.isoformat() == "2026-03-15T01:00:00"
