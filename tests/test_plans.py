"""Physical plan shapes: group limits before shuffles, pushed filters, no Python in Gold."""

import datetime as dt

import pytest

from leadlake.plans import audit, feeds, gold, silver
from leadlake.sources.landed import read_table
from leadlake.spec import ENTITIES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", list(ENTITIES))
def test_silver_limits_groups_before_the_shuffle_and_pushes_key_filter(spark, sf001, name):
    plan = _plan(silver.silver_snapshot(spark, sf001, name))
    assert "WindowGroupLimit" in plan
    assert f"IsNotNull({ENTITIES[name].key})" in plan


GOLD = [gold.fact_payments, gold.fact_activities, gold.dim_users_scd2, gold.net_revenue,
        gold.ltv_by_platform, gold.campaign_roi, gold.funnel_velocity, gold.counselor_conversion,
        gold.churn_signals, gold.touches_before_payment, gold.touch_attribution,
        gold.user_360_profile, gold.payment_failures, gold.approx_campaign_reach,
        feeds.payments_current, audit.data_quality_profile, audit.referential_integrity]


@pytest.mark.parametrize("fn", GOLD, ids=lambda f: f.__name__)
def test_no_python_in_gold_plans(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker


def test_scans_read_only_the_columns_used(spark, sf001):
    plan = _plan(audit.high_watermark(spark, sf001))
    assert "ReadSchema: struct<updated_at:timestamp_ntz>" in plan
