"""Metric operators on hand-built samples (made up for the test)."""

import datetime as dt

import pytest

from custlens.operators import metrics as M

T0 = dt.datetime(2026, 3, 30, 10, 0)
LABELS = '{instance="i1:1",job="j"}'


def _samples(spark, rows):
    return M.samples(spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double"))


def test_counter_rate_treats_a_drop_as_a_reset(spark):
    pts = [(0, 100.0), (60, 160.0), (120, 10.0), (180, 70.0)]
    rows = [("c", LABELS, T0 + dt.timedelta(seconds=s), v) for s, v in pts]
    rows.append(rows[1])  # an exact copy counts once
    rates = {r["ts"]: r["rate"] for r in M.counter_rate(_samples(spark, rows), "c").collect()}
    assert rates[T0] is None
    assert rates[T0 + dt.timedelta(seconds=60)] == pytest.approx(1.0)
    # 60 up, then a reset to 10 (counts 10), then 60 up: 130 over 180 s.
    assert rates[T0 + dt.timedelta(seconds=180)] == pytest.approx(130 / 180)


def test_step_values_skip_nan_and_take_the_last_sample(spark):
    rows = [("g", LABELS, T0 + dt.timedelta(minutes=1), 1.0),
            ("g", LABELS, T0 + dt.timedelta(minutes=30), 3.0),
            ("g", LABELS, T0 + dt.timedelta(minutes=50), float("nan"))]
    steps = M.step_values(_samples(spark, rows), "g").collect()
    assert [(r["hour"], r["value"]) for r in steps] == [(T0, 3.0)]
    summary = M.series_summary(_samples(spark, rows)).first()
    assert summary["samples"] == 3 and summary["mean"] == 2.0 and summary["last_valid"] == 3.0
    assert summary["last"] != summary["last"]  # the last sample is NaN


def test_select_treats_missing_labels_as_empty(spark):
    rows = [("m", '{job="a",task_id="0_1"}', T0, 1.0), ("m", '{job="a"}', T0, 2.0),
            ("m", '{job="a",task_id="0_2"}', T0, float("nan"))]
    got = M.select(_samples(spark, rows), "m", {"job": "a"}, {"task_id": "0_.*"}, lambda v: v > 0)
    assert [r["labels"] for r in got.collect()] == ['{job="a",task_id="0_1"}']
    empty = M.select(_samples(spark, rows), "m", {"task_id": ""}, {}, lambda v: v >= 0)
    assert [r["labels"] for r in empty.collect()] == ['{job="a"}']


def _steps(spark, rows):
    return _samples(spark, [(m, labels, T0 + dt.timedelta(minutes=minute), v) for m, labels, minute, v in rows])


def test_info_label_is_copied_by_instance_and_hour(spark):
    s = _steps(spark, [("g", '{instance="a",job="j"}', 1, 3.0), ("g", '{instance="b",job="j"}', 1, 4.0),
                       ("g", '{instance="a",job="j"}', 61, 5.0),
                       ("info", '{application_id="app",instance="a"}', 2, 1.0)])
    found = M.info_enrich(M.step_values(s, "g"), M.step_values(s, "info")).collect()
    assert [tuple(r) for r in found] == [(T0, '{application_id="app",instance="a",job="j"}', 3.0)]


def test_ranking_sums_over_dropped_labels(spark):
    s = _steps(spark, [("g", '{instance="a",kind="x"}', 0, 1.0), ("g", '{instance="b",kind="x"}', 0, 2.0),
                       ("g", '{instance="a",kind="y"}', 0, 5.0), ("g", '{instance="a",kind="w"}', 0, 3.0)])
    found = M.series_ranking(M.snapshot(s, "2026-03-30T10:00:00Z", 60_000), ["instance"]).collect()
    assert [tuple(r) for r in found] == [(1, '{kind="y"}', 5.0), (2, '{kind="w"}', 3.0), (3, '{kind="x"}', 3.0)]


def test_rollup_without_labels_averages_the_rest(spark):
    s = _steps(spark, [("g", '{job="j",thread_id="1"}', 0, 1000.0), ("g", '{job="j",thread_id="2"}', 0, 3000.0),
                       ("g", '{job="k"}', 0, 500.0)])
    found = M.rollup_without(M.step_values(s, "g"), ["thread_id"], scale=1000.0).collect()
    assert {(r["labels"], r["value"]) for r in found} == {('{job="j"}', 2.0), ('{job="k"}', 0.5)}


def test_tasks_are_split_and_assigned(spark):
    s = _steps(spark, [("g", '{instance="a",job="j",task_id="0_1",thread_id="t"}', 0, 1.0),
                       ("g", '{instance="a",job="j",task_id="odd",thread_id="t"}', 0, 1.0),
                       ("g", '{instance="a",job="j",processor_node_id="p",task_id="2_1"}', 0, 1.0)])
    assert {tuple(r) for r in M.task_label_split(s).collect()} == {
        ("a", "0_1", "0", "1"), ("a", "odd", None, None), ("a", "2_1", "2", "1")}
    assert {(r["kind"], r["owner"], tuple(r["members"])) for r in M.task_assignment(s).collect()} == {
        ("thread_tasks", "t", ("0_1", "odd")), ("subtopology_processors", "2", ("p",))}


def test_health_overview_has_a_column_for_each_measure(spark):
    s = _steps(spark, [("c", '{instance="a",job="j"}', 0, 0.0), ("c", '{instance="a",job="j"}', 1, 60.0),
                       ("c", '{instance="b",job="j"}', 0, 0.0), ("c", '{instance="b",job="j"}', 1, 120.0),
                       ("c", '{instance="a",job="once"}', 0, 9.0),
                       ("g", '{instance="a",job="j"}', 0, 0.0), ("g", '{instance="b",job="j"}', 0, 4.0),
                       ("m", '{area="heap",instance="a"}', 0, 7.0), ("m", '{area="nonheap"}', 0, 8.0)])
    found = M.service_health(s, {"rate": "c"}, {"late": ("g", lambda v: v > 0)}, "m")
    assert {tuple(r) for r in found.collect()} == {(T0, "j", 3.0, 4.0, None), (T0, "", None, None, 7.0)}
