"""Metric label text parsing and formatting."""

from pyspark.sql import functions as F

from custlens.functions import labels as L


def test_parse_format_round_trip_and_edits(spark):
    df = spark.createDataFrame(
        [('{instance="h:7071",job="a",task_id="0_1"}',), ("{}",), ('{x="a=b"}',)], "labels string")
    out = df.select(
        "labels",
        L.format_text(L.parse(F.col("labels"))).alias("again"),
        L.get(L.parse(F.col("labels")), "job").alias("job"),
        L.format_text(L.without(L.parse(F.col("labels")), ["task_id"])).alias("without"),
        L.format_text(L.with_label(L.parse(F.col("labels")), "app", F.lit("p"))).alias("with"),
    ).collect()
    rows = {r["labels"]: r for r in out}
    first = rows['{instance="h:7071",job="a",task_id="0_1"}']
    assert first["again"] == first["labels"]
    assert first["job"] == "a"
    assert first["without"] == '{instance="h:7071",job="a"}'
    assert first["with"] == '{app="p",instance="h:7071",job="a",task_id="0_1"}'
    assert rows["{}"]["again"] == "{}" and rows["{}"]["job"] == ""
    assert rows['{x="a=b"}']["again"] == '{x="a=b"}'


def test_full_match_is_anchored(spark):
    df = spark.createDataFrame([("0_1",), ("10_1",), ("",)], "v string")
    got = [r[0] for r in df.select(L.full_match(F.col("v"), "0_.*")).collect()]
    assert got == [True, False, False]
