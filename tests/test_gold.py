import math

import pytest

from leadlake.plans import gold, reference_sql
from tests.oracle import assert_same, duckdb_rows

EXACT = ["fact_payments", "fact_activities", "dim_users_scd2", "dim_counselors_scd2",
         "dim_campaigns", "net_revenue", "ltv_by_platform", "campaign_roi", "funnel_velocity",
         "funnel_stage_counts", "stage_transitions", "funnel_leakage", "payment_failures",
         "counselor_conversion", "counselor_call_stats", "calls_by_team_at_call_time",
         "counselor_at_payment", "engagement_score", "session_attendance_rates",
         "churn_signals", "touches_before_payment", "touch_attribution",
         "payment_retry_outcomes", "campaign_activity_daily", "top_active_users",
         "user_360_profile", "user_journey_timeline", "refund_reasons", "refund_lag_report", "counselor_load_balance",
         "lead_response_time", "campaign_cohort_retention", "payment_mode_adoption", "mentor_session_attendance"]


def _rank_ok(values, v, q, n):
    """True when ``v`` sits at some position within 0.01 n of q n in the sorted values."""
    s = sorted(values)
    positions = [i + 1 for i, x in enumerate(s) if x == v]
    return bool(positions) and min(abs(p - q * n) for p in positions) <= max(0.01 * n, 1)


def test_call_duration_quantiles_within_rank_error(spark, sf01):
    got = {r.counselor_id: r for r in gold.call_duration_quantiles(spark, sf01).collect()}
    _, rows = duckdb_rows(f"SELECT counselor_id, list(duration_seconds) FROM ({reference_sql('silver_calls')}) "
                          "WHERE counselor_id IS NOT NULL AND duration_seconds IS NOT NULL GROUP BY 1", sf01)
    assert set(got) == {r[0] for r in rows}
    for cid, durations in rows:
        r = got[cid]
        n = len(durations)
        assert r.n == n
        s = sorted(durations)
        if n <= 100:
            assert r.p50_seconds == s[math.ceil(0.5 * n) - 1]
            assert r.p90_seconds == s[math.ceil(0.9 * n) - 1]
        assert _rank_ok(durations, r.p50_seconds, 0.5, n)
        assert _rank_ok(durations, r.p90_seconds, 0.9, n)


def test_funnel_velocity_quantiles_within_rank_error(spark, sf01):
    r = gold.funnel_velocity_quantiles(spark, sf01).collect()[0]
    _, rows = duckdb_rows("SELECT (epoch_us(won_at) - epoch_us(contacted_at)) / 3600000000.0 FROM ("
                          + reference_sql("funnel_durations") + ") WHERE won_at IS NOT NULL", sf01)
    hours = [x[0] for x in rows]
    assert r.n == len(hours)
    assert _rank_ok([round(h, 9) for h in hours], round(r.p50_hours, 9), 0.5, r.n)
    assert _rank_ok([round(h, 9) for h in hours], round(r.p90_hours, 9), 0.9, r.n)


def test_approx_campaign_reach_within_five_percent(spark, sf01):
    got = {(r.campaign_id, r.month): r for r in gold.approx_campaign_reach(spark, sf01).collect()}
    _, rows = duckdb_rows("SELECT campaign_id, CAST(date_trunc('month', activity_date) AS DATE), count(*), "
                          f"count(DISTINCT user_id) FROM ({reference_sql('silver_activities')}) GROUP BY 1, 2",
                          sf01)
    assert len(got) == len(rows)
    for cid, month, n, exact in rows:
        r = got[(cid, month)]
        assert r.activities == n
        assert abs(r.reach - exact) <= 0.05 * exact
