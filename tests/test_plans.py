"""Physical plans of the main jobs: no all-pairs joins, no row-at-a-time Python, pushed filters."""

from __future__ import annotations

import pytest

from learnsync.plans import jobs

MAIN_JOBS = [
    "sync_contacts",
    "project_courses",
    "project_enrollments",
    "assignment_completers",
    "scan_timeline",
    "apply_crm_acks",
    "sync_associations",
    "batch_payloads",
    "quarantine_rows",
]


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_plan_shape(spark, data_root, name):
    df = getattr(jobs, name)(spark, str(data_root / "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_timeline_scan_prunes_and_pushes(spark, data_root):
    df = jobs.assignment_completers(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(event_type,unitprogress_assignment_answered)" in plan
    assert "ReadSchema: struct<event_type:string,unit_id:bigint,user_id:bigint>" in plan
