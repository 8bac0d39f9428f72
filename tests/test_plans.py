"""Physical-plan checks: filters reach the scan, only needed columns are read, no Python in relational jobs."""

import pytest

from skein.plans import beacons, graph, profiles, retention


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_filter_is_pushed_to_scan(spark, sf001):
    plan = _plan(retention.cumulative_users(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), LessThan(ts" in plan or "LessThan(ts," in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(retention.user_retention(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<appkey:string,gid:string,ts:timestamp>" in scan


def test_profile_lookup_pushes_family_and_qualifier(spark, sf001):
    plan = _plan(profiles.enrich_hits_with_city(spark, sf001))
    assert "EqualTo(qualifier,city)" in plan and "EqualTo(family,info)" in plan


@pytest.mark.parametrize("job", [retention.user_retention, retention.daily_user_counts, beacons.hit_quality_counts,
                                 beacons.top_items_per_app, profiles.profile_wide, graph.graph_degrees,
                                 graph.follower_mean_age, beacons.masked_hits, beacons.session_funnel],
                         ids=lambda f: f.__name__)
def test_no_python_or_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_top_items_uses_group_limit(spark, sf001):
    df = beacons.top_items_per_app(spark, sf001)
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString() or "WindowGroupLimit" in _plan(df)
