"""Physical plans: no Python in the batch operators, pushdown and pruning at the scan."""

import pytest

from custlens.operators import records
from custlens.plans import common, logreports, metrics, profiles, shared, triage

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    triage.decode_log, triage.merged_updates, profiles.attribute_history,
    profiles.customer_profiles, shared.shared_phones, logreports.partition_health,
    metrics.counter_rate, metrics.bean_name_mapping,
], ids=lambda q: q.__name__)
def test_no_python_in_batch_plans(spark, small, query):
    plan = _plan(query(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_topic_filter_reaches_the_scan(spark, small):
    plan = _plan(triage.topic_scan(spark, small, "email-updates"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,email-updates)]" in plan


def test_offset_reports_read_only_what_they_need(spark, small):
    plan = _plan(logreports.end_offsets(spark, small))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan


def test_metric_filter_reaches_the_scan(spark, small):
    plan = _plan(metrics.metric_rollup(spark, small))
    assert "EqualTo(metric,streams_task_process_total)" in plan


def test_filters_do_not_repeat_the_json_steps(spark, small):
    letters = records.dead_letters(common.decoded(spark, small, keep=False))
    plan = letters._jdf.queryExecution().optimizedPlan().toString()
    assert "variant_get" in plan
    assert not any("variant_get" in line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter"))
