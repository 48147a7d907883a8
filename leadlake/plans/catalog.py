"""Every named query and job of the library, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leadlake.plans import (
    assignment, audit, churn, erasure, feeds, gold, landing, lead_scoring, people, refresh, restatement, silver,
    user_history,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Name -> ``(spark, root) -> DataFrame`` for the queries that read landed tables."""
    out: dict[str, Callable] = {}
    for module, names in (
        (silver, ["silver_users", "silver_counselors", "silver_opportunities",
                  "silver_lead_status_history", "silver_activities", "silver_calls",
                  "silver_sessions", "silver_session_attendance", "silver_refunds",
                  "refund_repeat_summary"]),
        (feeds, ["payments_current", "campaigns_current", "feed_payments_to_silver",
                 "feed_campaigns_to_silver", "feed_quarantine", "feed_schema_drift",
                 "delivery_totals"]),
        (gold, ["fact_payments", "fact_activities", "dim_users_scd2", "dim_counselors_scd2",
                "dim_campaigns", "net_revenue", "ltv_by_platform",
                "campaign_roi", "funnel_velocity", "funnel_velocity_quantiles",
                "funnel_stage_counts", "stage_transitions", "funnel_leakage", "payment_failures",
                "payment_mode_adoption", "mentor_session_attendance",
                "counselor_conversion", "call_duration_quantiles", "counselor_call_stats",
                "calls_by_team_at_call_time", "counselor_at_payment", "engagement_score",
                "session_attendance_rates", "churn_signals", "touches_before_payment",
                "touch_attribution", "payment_retry_outcomes", "campaign_activity_daily",
                "approx_campaign_reach", "top_active_users", "user_360_profile",
                "user_journey_timeline", "refund_reasons", "refund_lag_report",
                "counselor_load_balance", "lead_response_time",
                "campaign_cohort_retention"]),
        (churn, ["churn_risk_model"]),
        (audit, ["table_row_counts", "high_watermark", "run_metrics", "duplicate_rows_report",
                 "late_arrivals_report", "watermark_current", "watermark_monotone",
                 "data_quality_profile", "referential_integrity"]),
        (people, ["same_person_accounts"]),
        (assignment, ["assign_unowned_leads"]),
        (restatement, ["revenue_as_known"]),
        (erasure, ["erase_user"]),
        (lead_scoring, ["lead_win_model"]),
        (user_history, ["dim_users_scd2_incremental"]),
        (refresh, ["silver_refresh"]),
        (landing, ["bronze_csv_roundtrip", "feed_land_hourly"]),
    ):
        for name in names:
            out[name] = getattr(module, name)
    return out
