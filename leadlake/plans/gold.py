"""Gold: dimensions, facts and the funnel, revenue and churn metrics.

Every metric is a function of DataFrames (so a scheduled job can feed it the
written Silver and feed snapshots) with a ``(spark, root)`` wrapper that
derives its inputs from the landed tables. Each input is reduced to the join
key before joining (a user has many opportunities, calls and payments, and a
payment many refunds), so nothing is multiplied by fan-out and hot keys are
combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.functions.columns import to_local
from leadlake.operators.history import as_of_interval, observations, scd2
from leadlake.operators.ranking import latest_version_before, sequence_within, with_previous
from leadlake.plans import inputs

PAID = "SUCCESS"
FAILED = "FAILED"
HOUR_US = 3_600_000_000.0


def _hours(a, b):
    """Hours from ``a`` to ``b`` as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", a, b) / F.lit(HOUR_US)


def surrogate_key(*parts) -> F.Column:
    """A deterministic text surrogate key of the given values."""
    return F.sha2(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]), 256)


# ----------------------------------------------------------------------------- dimensions


USER_TRACKED = ("email", "proper_name", "city")
COUNSELOR_TRACKED = ("counselor_name", "team_name", "manager_name")


def users_scd2(conformed_users: DataFrame) -> DataFrame:
    """Type 2 user versions from every conformed landed users row."""
    obs = observations(conformed_users, "user_id", "updated_at", USER_TRACKED)
    dim = scd2(obs, "user_id", "updated_at", USER_TRACKED)
    return dim.select(surrogate_key(F.col("user_id"), F.col("effective_start_date")).alias("user_sk"),
                      "user_id", *USER_TRACKED, "effective_start_date", "effective_end_date",
                      "is_active")


def counselors_scd2(conformed_counselors: DataFrame) -> DataFrame:
    """Type 2 counselor versions, so team and manager moves keep their history."""
    obs = observations(conformed_counselors, "counselor_id", "updated_at", COUNSELOR_TRACKED)
    dim = scd2(obs, "counselor_id", "updated_at", COUNSELOR_TRACKED)
    return dim.select(
        surrogate_key(F.col("counselor_id"), F.col("effective_start_date")).alias("counselor_sk"),
        "counselor_id", *COUNSELOR_TRACKED, "effective_start_date", "effective_end_date",
        "is_active")


def campaigns_dim(current_campaigns: DataFrame) -> DataFrame:
    """The current campaigns with a surrogate key fixed by campaign id."""
    return current_campaigns.select(surrogate_key(F.lit("campaign"), F.col("campaign_id")).alias("campaign_sk"),
                                    *current_campaigns.columns)


# ----------------------------------------------------------------------------- facts


def payments_fact(current_payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per payment with its refunds totalled first, then paid and net amounts."""
    per_payment = (refunds.where(F.col("payment_id").isNotNull())
                          .groupBy("payment_id")
                          .agg(F.count(F.lit(1)).alias("refund_count"),
                               F.sum(F.coalesce("refund_amount", F.lit(0))).alias("refund_total")))
    paid = F.when(F.col("payment_status") == PAID, F.coalesce("amount", F.lit(0))).otherwise(0)
    return (current_payments.join(per_payment, "payment_id", "left")
            .select("payment_id", "user_id", "amount", "payment_status",
                    to_local("payment_datetime").alias("payment_datetime"),
                    F.coalesce("refund_count", F.lit(0)).alias("refund_count"),
                    F.coalesce("refund_total", F.lit(0)).alias("refund_total"),
                    paid.cast("bigint").alias("paid_amount"))
            .withColumn("net_amount", F.col("paid_amount") - F.col("refund_total")))


def activities_fact(activities: DataFrame, opportunities: DataFrame,
                    current_campaigns: DataFrame) -> DataFrame:
    """One row per activity with its opportunity's stage and counselor and its campaign.

    The hot opportunity is on the many side of an equi-join against one row per
    opportunity; adaptive execution splits its partition across tasks.
    """
    opp = opportunities.select("opportunity_id", F.col("stage").alias("opportunity_stage"),
                               F.col("assigned_counselor_id").alias("counselor_id"))
    camp = current_campaigns.select("campaign_id", "platform", "campaign_source")
    return (activities.join(opp, "opportunity_id", "left").join(camp, "campaign_id", "left")
            .select("activity_id", "user_id", "opportunity_id", "campaign_id", "activity_type",
                    "activity_date", "opportunity_stage", "counselor_id", "platform",
                    "campaign_source"))


# ----------------------------------------------------------------------------- attribution


def first_campaign(opportunities: DataFrame) -> DataFrame:
    """Each user's campaign: that of their earliest opportunity with a campaign.

    Earliest by ``created_at`` (NULL last), then lowest opportunity id; found
    with a struct ``min`` so a user with many leads is combined map-side.
    """
    linked = opportunities.where(F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
    first = linked.groupBy("user_id").agg(F.min(F.struct(
        F.col("created_at").isNull().alias("n"), F.col("created_at").alias("c"),
        F.col("opportunity_id").alias("o"), F.col("campaign_id").alias("campaign_id"))).alias("f"))
    return first.select("user_id", F.col("f.campaign_id").alias("campaign_id"))


def user_revenue(fact_payments: DataFrame) -> DataFrame:
    """Per user: net revenue and whether any payment succeeded."""
    return (fact_payments.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.sum("net_amount").alias("net_revenue"),
                 F.max(F.col("payment_status") == PAID).alias("has_paid")))


def attributed_users(opportunities: DataFrame, current_campaigns: DataFrame,
                     fact_payments: DataFrame) -> DataFrame:
    """Attributed users with campaign, platform, source, net revenue and paying flag."""
    camp = current_campaigns.select("campaign_id", "platform", "campaign_source")
    return (first_campaign(opportunities)
            .join(camp, "campaign_id", "left")
            .join(user_revenue(fact_payments), "user_id", "left")
            .withColumn("net_revenue", F.coalesce("net_revenue", F.lit(0)))
            .withColumn("has_paid", F.coalesce("has_paid", F.lit(False))))


def ltv_by_platform_df(opportunities, current_campaigns, fact_payments) -> DataFrame:
    att = attributed_users(opportunities, current_campaigns, fact_payments)
    return (att.groupBy("platform")
               .agg(F.count(F.lit(1)).alias("attributed_users"),
                    F.count_if("has_paid").alias("paying_users"),
                    F.sum("net_revenue").alias("net_revenue"))
               .withColumn("ltv", F.try_divide(F.col("net_revenue"), F.col("attributed_users"))
                           .cast("double")))


def campaign_roi_df(opportunities, current_campaigns, fact_payments) -> DataFrame:
    att = attributed_users(opportunities, current_campaigns, fact_payments)
    per_campaign = att.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("attributed_users"), F.sum("net_revenue").alias("net_revenue"))
    leads = (opportunities.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
             .agg(F.count(F.lit(1)).alias("leads")))
    spend = F.col("daily_spend")
    return (current_campaigns.select("campaign_id", "platform", "daily_spend", "clicks")
            .join(leads, "campaign_id", "left").join(per_campaign, "campaign_id", "left")
            .select("campaign_id", "platform", "daily_spend", "clicks",
                    F.coalesce("leads", F.lit(0)).alias("leads"),
                    F.coalesce("attributed_users", F.lit(0)).alias("attributed_users"),
                    F.coalesce("net_revenue", F.lit(0)).alias("net_revenue"))
            .withColumns({
                "roi": F.try_divide(F.col("net_revenue") - spend, spend).cast("double"),
                "cost_per_click": F.try_divide(spend, F.col("clicks")).cast("double"),
                "cost_per_lead": F.try_divide(spend, F.col("leads")).cast("double")}))


# ----------------------------------------------------------------------------- revenue


def net_revenue_df(fact_payments: DataFrame) -> DataFrame:
    """Paid, refunded and net per payment month, plus a grand total row (a rollup)."""
    return (fact_payments.withColumn("month", F.trunc("payment_datetime", "month"))
            .rollup("month")
            .agg(F.grouping("month").alias("_g"),
                 F.count(F.lit(1)).alias("payments"),
                 F.count_if(F.col("payment_status") == PAID).alias("paid_payments"),
                 F.sum("paid_amount").alias("gross_paid"),
                 F.sum("refund_total").alias("refunds"))
            .select("month", (F.col("_g") == 1).alias("is_total"), "payments", "paid_payments",
                    "gross_paid", "refunds",
                    (F.col("gross_paid") - F.col("refunds")).alias("net_revenue")))


def payment_failures_df(current_payments: DataFrame) -> DataFrame:
    """Failure rate per payment mode; failed payments per reason with their share."""
    by_mode = (current_payments.groupBy("payment_mode")
               .agg(F.count(F.lit(1)).alias("payments"),
                    F.count_if(F.col("payment_status") == FAILED).alias("failed"))
               .select(F.lit("payment_mode").alias("dimension"),
                       F.col("payment_mode").alias("value"), "payments", "failed",
                       F.try_divide(F.col("failed"), F.col("payments")).cast("double").alias("rate")))
    by_reason = (current_payments.where(F.col("payment_status") == FAILED)
                 .groupBy("failure_reason").agg(F.count(F.lit(1)).alias("payments"))
                 # one row per distinct reason: the share's denominator is a small window
                 .select(F.lit("failure_reason").alias("dimension"),
                         F.col("failure_reason").alias("value"), "payments",
                         F.col("payments").alias("failed"),
                         F.try_divide(F.col("payments"), F.sum("payments").over(Window.partitionBy()))
                         .cast("double").alias("rate")))
    return by_mode.unionByName(by_reason)


def payment_mode_adoption_df(current_payments: DataFrame) -> DataFrame:
    """Per local month and payment mode: successful payments, their payers and the mode's share of the month."""
    modes = (current_payments.where(F.col("payment_status") == PAID)
             .groupBy(F.trunc(to_local("payment_datetime"), "month").alias("month"), "payment_mode")
             .agg(F.count(F.lit(1)).alias("payments"), F.countDistinct("user_id").alias("payers")))
    # one row per month and mode: the share's denominator is a small window
    return modes.withColumn("share", (F.col("payments") / F.sum("payments").over(Window.partitionBy("month"))).cast("double"))


# ----------------------------------------------------------------------------- funnel


def funnel_durations(status_history: DataFrame) -> DataFrame:
    """Per opportunity: first CONTACTED time, and first WON time at or after it (or NULL)."""
    rows = status_history.where(F.col("updated_at").isNotNull())
    per_opp = rows.groupBy("opportunity_id").agg(
        F.min(F.when(F.col("status") == "CONTACTED", F.col("updated_at"))).alias("contacted_at"))
    won = (rows.where(F.col("status") == "WON").select("opportunity_id", F.col("updated_at").alias("w"))
           .join(per_opp.where(F.col("contacted_at").isNotNull()), "opportunity_id")
           .where(F.col("w") >= F.col("contacted_at"))
           .groupBy("opportunity_id").agg(F.min("w").alias("won_at")))
    return per_opp.join(won, "opportunity_id", "left")


def funnel_velocity_df(status_history: DataFrame) -> DataFrame:
    d = funnel_durations(status_history)
    return d.agg(F.count(F.lit(1)).alias("opportunities"),
                 F.count("contacted_at").alias("contacted"),
                 F.count("won_at").alias("won_after_contact"),
                 F.avg(_hours(F.col("contacted_at"), F.col("won_at"))).alias("mean_hours"))


#: Rank accuracy of the quantile sketches: relative rank error 1 / 10,000.
QUANTILE_ACCURACY = 10_000


def funnel_velocity_quantiles_df(status_history: DataFrame) -> DataFrame:
    d = funnel_durations(status_history).where(F.col("won_at").isNotNull())
    h = _hours(F.col("contacted_at"), F.col("won_at"))
    q = F.percentile_approx(h, [0.5, 0.9], QUANTILE_ACCURACY)
    return d.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))


def funnel_stage_counts_df(opportunities, current_campaigns) -> DataFrame:
    camp = current_campaigns.select("campaign_id", "platform")
    counts = (opportunities.join(camp, "campaign_id", "left")
              .groupBy("platform", "stage").agg(F.count(F.lit(1)).alias("opportunities")))
    per_platform = Window.partitionBy("platform")
    return counts.withColumn("share", (F.col("opportunities")
                                       / F.sum("opportunities").over(per_platform)).cast("double"))


def stage_transitions_df(status_history: DataFrame) -> DataFrame:
    """Consecutive status pairs per opportunity, counted, with the mean gap in hours.

    Rows without an opportunity count as those of one.
    """
    rows = status_history.where(F.col("updated_at").isNotNull())
    paired = with_previous(rows, ["opportunity_id"],
                           [F.col("updated_at").asc(), F.col("id").asc()],
                           ["status", "updated_at"])
    moves = paired.where(F.col("_seq") > 1)
    return (moves.groupBy(F.col("prev_status").alias("from_status"),
                          F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.avg(_hours(F.col("prev_updated_at"), F.col("updated_at"))).alias("mean_hours")))


def funnel_leakage_df(opportunities, users, current_payments, sessions, attendance) -> DataFrame:
    opp = opportunities.agg(
        F.lit("opportunity_without_counselor").alias("leak"), F.count(F.lit(1)).alias("base"),
        F.count_if(F.col("assigned_counselor_id").isNull()).alias("leaked"))
    payers = current_payments.where(F.col("payment_status") == PAID).select("user_id")
    never = users.join(payers, "user_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    usr = users.agg(F.lit("user_never_paid").alias("leak"), F.count(F.lit(1)).alias("base"),
                    never.scalar().alias("leaked"))
    attended = attendance.where(F.col("session_id").isNotNull()).select("session_id")
    empty = sessions.join(attended, "session_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    ses = sessions.agg(F.lit("session_without_attendance").alias("leak"),
                       F.count(F.lit(1)).alias("base"), empty.scalar().alias("leaked"))
    return opp.unionByName(usr).unionByName(ses).withColumn(
        "share", F.try_divide(F.col("leaked"), F.col("base")).cast("double"))


# ----------------------------------------------------------------------------- counselors


def paid_times(current_payments: DataFrame) -> DataFrame:
    """Per user: successful payment times shifted to local wall time (first and last)."""
    ok = current_payments.where((F.col("payment_status") == PAID)
                                & F.col("payment_datetime").isNotNull()
                                & F.col("user_id").isNotNull())
    t = to_local("payment_datetime")
    return ok.groupBy("user_id").agg(F.min(t).alias("first_paid"), F.max(t).alias("last_paid"))


def counselor_conversion_df(calls: DataFrame, current_payments: DataFrame) -> DataFrame:
    """Share of called users who paid at or after the counselor's first call to them."""
    pairs = (calls.where(F.col("counselor_id").isNotNull())
             .groupBy("counselor_id", "user_id").agg(F.min("call_datetime").alias("first_call")))
    conv = (pairs.join(paid_times(current_payments).select("user_id", "last_paid"), "user_id", "left")
            .withColumn("_conv", F.coalesce(F.col("last_paid") >= F.col("first_call"), F.lit(False))))
    per = (conv.groupBy("counselor_id")
           .agg(F.count("user_id").alias("called_users"),
                F.count_if(F.col("_conv")).alias("converted_users"))
           .withColumn("conversion_rate", F.try_divide(F.col("converted_users"),
                                                       F.col("called_users")).cast("double")))
    # one row per counselor: ranking them is a small global window
    rank = Window.orderBy(F.col("conversion_rate").desc_nulls_last())
    return per.withColumn("conversion_rank", F.dense_rank().over(rank).cast("int"))


def call_duration_quantiles_df(calls: DataFrame) -> DataFrame:
    """Per counselor: call count and sketch-estimated median and 90th percentile duration."""
    rows = calls.where(F.col("counselor_id").isNotNull() & F.col("duration_seconds").isNotNull())
    q = F.percentile_approx(F.col("duration_seconds").cast("double"), [0.5, 0.9],
                            QUANTILE_ACCURACY)
    return (rows.groupBy("counselor_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("counselor_id", "n", F.col("q")[0].alias("p50_seconds"),
                    F.col("q")[1].alias("p90_seconds")))


def counselor_call_stats_df(calls: DataFrame) -> DataFrame:
    """Weekly calls, connected calls and talk time per counselor (weeks start Monday)."""
    rows = calls.where(F.col("counselor_id").isNotNull())
    week = F.date_trunc("week", F.col("call_datetime")).cast("date")
    return (rows.groupBy("counselor_id", week.alias("week"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.col("call_outcome") == "CONNECTED").alias("connected"),
                 F.sum("duration_seconds").alias("total_seconds"),
                 F.avg("duration_seconds").alias("avg_seconds")))


def calls_by_team_df(calls: DataFrame, counselor_dim: DataFrame) -> DataFrame:
    """Calls credited to the team their counselor was in at call time (as-of the history)."""
    rows = (calls.where(F.col("counselor_id").isNotNull() & F.col("call_datetime").isNotNull())
            .select("call_id", "counselor_id", "call_datetime", "call_outcome"))
    # a counselor's Type 2 rows chain without gaps (each ends where the next starts),
    # so the latest version started at or before the call is the one valid at the call
    matched = latest_version_before(rows, counselor_dim, by="counselor_id", at="call_datetime",
                                    start="effective_start_date", take=["team_name"])
    return (matched.groupBy(F.col("team_name").alias("team"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.col("call_outcome") == "CONNECTED").alias("connected"),
                 F.count_distinct("counselor_id").alias("counselors")))


def counselor_at_payment_df(current_payments: DataFrame, conformed_opps_unshifted: DataFrame) -> DataFrame:
    """The counselor on the paying user's opportunity at the moment of payment."""
    obs = observations(conformed_opps_unshifted, "opportunity_id", "updated_at",
                       ("user_id", "assigned_counselor_id"))
    nxt = Window.partitionBy("opportunity_id").orderBy("updated_at")
    versions = obs.select("opportunity_id", "user_id", "assigned_counselor_id",
                          F.col("updated_at").alias("start"),
                          F.lead("updated_at").over(nxt).alias("end"))
    facts = current_payments.select("payment_id", "user_id", "payment_datetime")
    matched = as_of_interval(facts, versions.withColumn("_opp", F.col("opportunity_id")),
                             by="user_id", at="payment_datetime", start="start", end="end",
                             take=["opportunity_id", "assigned_counselor_id"], prefer=["_opp"])
    return matched.select("payment_id", "user_id", "payment_datetime", "opportunity_id",
                          F.col("assigned_counselor_id").alias("counselor_id"))


# ----------------------------------------------------------------------------- engagement


def engagement_score_df(attendance: DataFrame) -> DataFrame:
    return (attendance.groupBy("user_id")
            .agg(F.count("attended_flag").alias("recorded"),
                 F.count_if(F.col("attended_flag")).alias("attended"),
                 F.count_if(F.col("attended_flag").isNull()).alias("unknown"))
            .withColumn("score", F.try_divide(F.col("attended"), F.col("recorded")).cast("double")))


def session_attendance_rates_df(sessions: DataFrame, attendance: DataFrame) -> DataFrame:
    per = (attendance.where(F.col("session_id").isNotNull()).groupBy("session_id")
           .agg(F.count(F.lit(1)).alias("attendance_rows"),
                F.count_if(F.col("attended_flag")).alias("attended"),
                F.count_if(F.col("attended_flag").isNull()).alias("unknown")))
    out = sessions.select("session_id", "session_type", "session_datetime").join(
        per, "session_id", "left")
    rows, att, unk = (F.coalesce(F.col(c), F.lit(0)) for c in ("attendance_rows", "attended", "unknown"))
    return out.select("session_id", "session_type", "session_datetime",
                      rows.alias("attendance_rows"), att.alias("attended"), unk.alias("unknown"),
                      F.try_divide(att, rows - unk).cast("double").alias("rate"))


def mentor_session_attendance_df(sessions: DataFrame, attendance: DataFrame) -> DataFrame:
    """Attendance per mentor and session type, over all records of their sessions together."""
    counts = session_attendance_rates_df(sessions, attendance).select("session_id", "attendance_rows", "attended", "unknown")
    return (sessions.select("session_id", "mentor_id", "session_type").join(counts, "session_id")
            .groupBy("mentor_id", "session_type")
            .agg(F.count(F.lit(1)).alias("sessions"), *[F.sum(c).alias(c) for c in ("attendance_rows", "attended", "unknown")])
            .withColumn("rate", F.try_divide(F.col("attended"), F.col("attendance_rows") - F.col("unknown")).cast("double")))


def churn_signals_df(fact_payments: DataFrame, refunds: DataFrame, attendance: DataFrame) -> DataFrame:
    """Refund bands of paying users with their attendance before the first refund."""
    facts = fact_payments.where(F.col("user_id").isNotNull())
    users = (facts.groupBy("user_id")
             .agg(F.sum("paid_amount").alias("paid"), F.sum("refund_total").alias("refunded"),
                  F.max(F.col("payment_status") == PAID).alias("has_paid"))
             .where("has_paid").drop("has_paid"))
    first_refund = (refunds.where(F.col("payment_id").isNotNull())
                    .join(facts.select("payment_id", "user_id"), "payment_id")
                    .groupBy("user_id").agg(F.min("refund_datetime").alias("first_refund")))
    users = users.join(first_refund, "user_id", "left")
    att = (attendance.where(F.col("user_id").isNotNull())
           .join(users.select("user_id", "first_refund"), "user_id")
           .where(F.col("first_refund").isNull() | (F.col("joined_at") < F.col("first_refund")))
           .groupBy("user_id")
           .agg(F.count("attended_flag").alias("recorded"),
                F.count_if(F.col("attended_flag")).alias("attended")))
    u = (users.join(att, "user_id", "left")
         .withColumn("ratio", F.try_divide(F.col("refunded"), F.col("paid")).cast("double"))
         .withColumn("rate", F.try_divide(F.col("attended"), F.col("recorded")).cast("double")))
    band = (F.when(F.col("refunded") == 0, "none").when(F.col("ratio").isNull(), "unknown")
            .when(F.col("ratio") <= 0.1, "low").otherwise("high"))
    return (u.groupBy(band.alias("refund_band"))
            .agg(F.count(F.lit(1)).alias("users"), F.avg("ratio").alias("avg_refund_ratio"),
                 F.avg("rate").alias("avg_attendance_rate"),
                 F.count_if(F.col("rate").isNull()).alias("users_without_attendance")))


def touches_before_payment_df(activities, current_payments, opportunities, current_campaigns):
    """Emails sent before each paying user's first successful payment, by attributed channel."""
    first = paid_times(current_payments).select("user_id", "first_paid")
    emails = (activities.where(F.col("activity_type") == "EMAIL_SENT")
              .select("user_id", "activity_date")
              .join(first, "user_id")
              .where(F.col("activity_date") < F.col("first_paid"))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("emails")))
    camp = current_campaigns.select("campaign_id", "platform", "campaign_source")
    attribution = first_campaign(opportunities).join(camp, "campaign_id", "left")
    per_user = (first.join(emails, "user_id", "left")
                .join(attribution.select("user_id", "platform", "campaign_source"), "user_id", "left"))
    return (per_user.groupBy("platform", "campaign_source")
            .agg(F.count(F.lit(1)).alias("paying_users"),
                 F.sum(F.coalesce("emails", F.lit(0))).alias("emails"))
            .withColumn("avg_emails", F.try_divide(F.col("emails"), F.col("paying_users"))
                        .cast("double")))


def touch_attribution_df(activities: DataFrame, current_payments: DataFrame) -> DataFrame:
    """First-touch, last-touch and linear credit of campaigns for paying users.

    Touches are first combined per ``(user, campaign)`` (count, earliest and
    latest touch), so a user with a huge number of touches shrinks to a handful
    of rows; per user the first and last touches and the total follow from
    those rows, and one final aggregate per campaign sums the credit.
    """
    first = paid_times(current_payments).select("user_id", "first_paid")
    touches = (activities.where(F.col("campaign_id").isNotNull())
               .select("user_id", "campaign_id", "activity_date", "activity_id")
               .join(first, "user_id")
               .where(F.col("activity_date") < F.col("first_paid")))
    tkey = lambda: F.struct(F.col("activity_date").alias("d"), F.col("activity_id").alias("i"),
                            F.col("campaign_id").alias("c"))
    per_pair = (touches.groupBy("user_id", "campaign_id")
                .agg(F.count(F.lit(1)).alias("n"), F.min(tkey()).alias("lo"), F.max(tkey()).alias("hi")))
    per_user = Window.partitionBy("user_id")
    pairs = per_pair.select(
        "campaign_id", "n", F.sum("n").over(per_user).alias("total"),
        (F.col("lo") == F.min("lo").over(per_user)).alias("is_first"),
        (F.col("hi") == F.max("hi").over(per_user)).alias("is_last"))
    return (pairs.groupBy("campaign_id")
            .agg(F.count_if("is_first").alias("first_touch_users"),
                 F.count_if("is_last").alias("last_touch_users"),
                 F.sum(F.col("n") / F.col("total")).cast("double").alias("linear_credit"),
                 F.sum("n").alias("touches")))


def payment_retry_outcomes_df(lines: DataFrame, current_payments: DataFrame) -> DataFrame:
    """Failed reports before each payment's final status and the time to recover."""
    from leadlake.plans.feeds import records
    from leadlake.functions.columns import to_ntz

    recs = (records(lines, "payments").where(F.col("payment_id").isNotNull())
            .select("payment_id", "line", "payment_status", to_ntz("updated_at").alias("updated_at"))
            .dropDuplicates(["payment_id", "line"]))
    per = (recs.groupBy("payment_id")
           .agg(F.count(F.lit(1)).alias("reports"),
                F.count_if(F.col("payment_status") == FAILED).alias("failed_reports"),
                F.min(F.when(F.col("payment_status") == FAILED, F.col("updated_at")))
                .alias("first_failed_at")))
    final = current_payments.select("payment_id", F.col("payment_status").alias("final_status"),
                                    F.col("updated_at").alias("final_at"))
    out = per.join(final, "payment_id", "left")
    recovered = (F.col("final_status") == PAID) & (F.col("failed_reports") > 0)
    return out.select(
        "payment_id", "reports", "failed_reports", "final_status",
        F.coalesce(recovered, F.lit(False)).alias("recovered"),
        F.when(recovered, F.timestamp_diff("MICROSECOND", F.col("first_failed_at"), F.col("final_at"))
               / F.lit(60_000_000.0)).alias("minutes_to_success"))


# ----------------------------------------------------------------------------- activity volume


def campaign_activity_daily_df(activities: DataFrame) -> DataFrame:
    return (activities.groupBy("campaign_id", F.to_date("activity_date").alias("day"),
                               "activity_type")
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.count_distinct("user_id").alias("users")))


#: Size of the distinct-count sketch: 2^14 buckets, relative standard error about 0.8%.
#: Small groups stay in the sketch's exact list mode.
REACH_LG_K = 14


def approx_campaign_reach_df(activities: DataFrame) -> DataFrame:
    """Exact activity counts and sketch-estimated distinct users per campaign and month.

    The HyperLogLog sketches are built map-side and merged, so a hot campaign
    costs no more shuffle than a quiet one.
    """
    return (activities.groupBy("campaign_id", F.trunc("activity_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", REACH_LG_K))
                 .cast("double").alias("reach")))


def top_active_users_df(activities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most activities and their share of all activities."""
    total = activities.agg(F.count(F.lit(1))).scalar()
    per_user = (activities.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("activities")))
    top = per_user.orderBy(F.col("activities").desc(), F.col("user_id").asc()).limit(k)
    # at most k rows: numbering them is a tiny global window
    rank = Window.orderBy(F.col("activities").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "user_id",
                      "activities", (F.col("activities") / total).cast("double").alias("share"))


def user_360_df(users, opportunities, calls, activities, attendance, fact_payments,
                current_campaigns) -> DataFrame:
    """One wide row per user; every source is reduced per user before joining."""
    def per_user(df, *aggs):
        return df.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*aggs)

    opp = per_user(opportunities, F.count(F.lit(1)).alias("opportunities"),
                   F.count_if(F.col("stage") == "WON").alias("won"))
    cal = per_user(calls, F.count(F.lit(1)).alias("calls"))
    act = per_user(activities, F.count(F.lit(1)).alias("activities"))
    att = per_user(attendance, F.count_if(F.col("attended_flag")).alias("sessions_attended"))
    pay = per_user(fact_payments, F.sum("paid_amount").alias("paid_amount"),
                   F.sum("refund_total").alias("refunded"),
                   F.min(F.when(F.col("payment_status") == PAID, F.col("payment_datetime")))
                   .alias("first_payment_at"))
    camp = current_campaigns.select("campaign_id", F.col("platform").alias("attributed_platform"))
    plat = first_campaign(opportunities).join(camp, "campaign_id", "left").drop("campaign_id")
    out = users.select("user_id", "proper_name", "email", "city")
    for part in (opp, cal, act, att, pay, plat):
        out = out.join(part, "user_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return out.select("user_id", "proper_name", "email", "city", z("opportunities"), z("won"),
                      z("calls"), z("activities"), z("sessions_attended"), z("paid_amount"),
                      z("refunded"),
                      (F.coalesce("paid_amount", F.lit(0)) - F.coalesce("refunded", F.lit(0)))
                      .alias("net"), "first_payment_at", "attributed_platform")


def journey_events(activities, calls, attendance, current_payments) -> DataFrame:
    """Activities, calls, attendance and payments as one event stream per user."""
    def ev(df, source, eid, t, detail):
        return df.select("user_id", F.lit(source).alias("source"), F.col(eid).alias("event_id"),
                         t.alias("event_time"), detail.cast("string").alias("detail"))
    return (ev(activities, "activity", "activity_id", F.col("activity_date"), F.col("activity_type"))
            .unionByName(ev(calls, "call", "call_id", F.col("call_datetime"), F.col("call_outcome")))
            .unionByName(ev(attendance, "attendance", "attendance_id", F.col("joined_at"),
                            F.col("attended_flag")))
            .unionByName(ev(current_payments, "payment", "payment_id",
                            to_local("payment_datetime"), F.col("payment_status"))))


def user_journey_timeline_df(activities, calls, attendance, current_payments) -> DataFrame:
    """Every event of every user with its position in the user's time-ordered journey.

    Positions come from :func:`sequence_within`, which spreads a user with a
    very large share of all events over many tasks.
    """
    events = journey_events(activities, calls, attendance, current_payments)
    return sequence_within(events, ["user_id"],
                           [F.col("event_time").asc_nulls_last(), F.col("source").asc(),
                            F.col("event_id").asc()], out="seq")


def refund_reasons_df(refunds: DataFrame) -> DataFrame:
    return (refunds.groupBy(F.lower(F.trim("reason")).alias("reason_key"))
            .agg(F.count(F.lit(1)).alias("refunds"), F.sum("refund_amount").alias("refund_amount"),
                 F.count_if(F.col("payment_id_discrepancy") == "YES").alias("repeats")))


# ----------------------------------------------------------------------------- queries


def _s(spark, root, name):
    return inputs.silver_table(spark, root, name)


def fact_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments fact: one row per current payment with refunds totalled and net amount."""
    return payments_fact(inputs.payments(spark, root), _s(spark, root, "refunds"))


def fact_activities(spark: SparkSession, root: str) -> DataFrame:
    """Activities fact with opportunity stage, counselor and campaign context."""
    return activities_fact(_s(spark, root, "activities"), _s(spark, root, "opportunities"),
                           inputs.campaigns(spark, root))


def dim_users_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 user dimension over the whole landed history."""
    return users_scd2(inputs.conformed(spark, root, "users"))


def dim_counselors_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 counselor dimension over the whole landed history."""
    return counselors_scd2(inputs.conformed(spark, root, "counselors"))


def dim_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaign dimension with a deterministic surrogate key."""
    return campaigns_dim(inputs.campaigns(spark, root))


def net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Paid, refunded and net revenue per payment month, with a grand total row."""
    return net_revenue_df(fact_payments(spark, root))


def ltv_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value per ad platform under first-campaign attribution."""
    return ltv_by_platform_df(_s(spark, root, "opportunities"), inputs.campaigns(spark, root),
                              fact_payments(spark, root))


def campaign_roi(spark: SparkSession, root: str) -> DataFrame:
    """Return on spend, cost per click and cost per lead of every campaign."""
    return campaign_roi_df(_s(spark, root, "opportunities"), inputs.campaigns(spark, root),
                           fact_payments(spark, root))


def funnel_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Mean hours from a lead's first CONTACTED to its first WON at or after it."""
    return funnel_velocity_df(_s(spark, root, "lead_status_history"))


def funnel_velocity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of the CONTACTED-to-WON hours (sketch, rank error 1e-4)."""
    return funnel_velocity_quantiles_df(_s(spark, root, "lead_status_history"))


def funnel_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current opportunities per platform and stage with each stage's share."""
    return funnel_stage_counts_df(_s(spark, root, "opportunities"), inputs.campaigns(spark, root))


def stage_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status-to-status moves of leads, counted, with the mean gap in hours."""
    return stage_transitions_df(_s(spark, root, "lead_status_history"))


def funnel_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Leads without a counselor, users who never paid, sessions nobody attended."""
    return funnel_leakage_df(_s(spark, root, "opportunities"), _s(spark, root, "users"),
                             inputs.payments(spark, root), _s(spark, root, "sessions"),
                             _s(spark, root, "session_attendance"))


def payment_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failure rate per payment mode and failed payments per reason."""
    return payment_failures_df(inputs.payments(spark, root))


def payment_mode_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Month by month share of payment modes among successful payments."""
    return payment_mode_adoption_df(inputs.payments(spark, root))


def counselor_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Counselors ranked by the share of called users who then paid."""
    return counselor_conversion_df(_s(spark, root, "calls"), inputs.payments(spark, root))


def call_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per counselor: median and 90th percentile call duration (sketch, rank error 1e-4)."""
    return call_duration_quantiles_df(_s(spark, root, "calls"))


def counselor_call_stats(spark: SparkSession, root: str) -> DataFrame:
    """Weekly call workload per counselor."""
    return counselor_call_stats_df(_s(spark, root, "calls"))


def calls_by_team_at_call_time(spark: SparkSession, root: str) -> DataFrame:
    """Calls per team, crediting the team the counselor was in when calling."""
    return calls_by_team_df(_s(spark, root, "calls"), dim_counselors_scd2(spark, root))


def counselor_at_payment(spark: SparkSession, root: str) -> DataFrame:
    """The counselor assigned to the payer's opportunity at the moment of payment."""
    opps = inputs.landed(spark, root, "opportunities")
    from leadlake.functions.columns import to_id
    typed = opps.withColumn("assigned_counselor_id", to_id("assigned_counselor_id"))
    return counselor_at_payment_df(inputs.payments(spark, root), typed)


def engagement_score(spark: SparkSession, root: str) -> DataFrame:
    """Attended over recorded sessions per user; unrecorded attendance counted apart."""
    return engagement_score_df(_s(spark, root, "session_attendance"))


def session_attendance_rates(spark: SparkSession, root: str) -> DataFrame:
    """Attendance per session, including sessions nobody attended."""
    return session_attendance_rates_df(_s(spark, root, "sessions"),
                                       _s(spark, root, "session_attendance"))


def mentor_session_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Attendance per mentor and session type, to see whose sessions users skip."""
    return mentor_session_attendance_df(_s(spark, root, "sessions"), _s(spark, root, "session_attendance"))


def churn_signals(spark: SparkSession, root: str) -> DataFrame:
    """Refund bands of paying users and their attendance before the first refund."""
    return churn_signals_df(fact_payments(spark, root), _s(spark, root, "refunds"),
                            _s(spark, root, "session_attendance"))


def touches_before_payment(spark: SparkSession, root: str) -> DataFrame:
    """Marketing emails before the first successful payment, per platform and channel."""
    return touches_before_payment_df(_s(spark, root, "activities"), inputs.payments(spark, root),
                                     _s(spark, root, "opportunities"), inputs.campaigns(spark, root))


def touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """First-touch, last-touch and linear campaign credit for paying users."""
    return touch_attribution_df(_s(spark, root, "activities"), inputs.payments(spark, root))


def payment_retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Failed attempts before each payment's final status and minutes to recover."""
    from leadlake.plans.feeds import feed_lines
    return payment_retry_outcomes_df(feed_lines(spark, root, "payments"),
                                     inputs.payments(spark, root))


def campaign_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily activities and distinct users per campaign and activity type."""
    return campaign_activity_daily_df(_s(spark, root, "activities"))


def approx_campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    """Monthly distinct users reached per campaign, estimated with mergeable HyperLogLog sketches."""
    return approx_campaign_reach_df(_s(spark, root, "activities"))


def top_active_users(spark: SparkSession, root: str) -> DataFrame:
    """The ten users with the most activities."""
    return top_active_users_df(_s(spark, root, "activities"))


def user_360_profile(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per user across funnel, engagement and money."""
    return user_360_df(_s(spark, root, "users"), _s(spark, root, "opportunities"),
                       _s(spark, root, "calls"), _s(spark, root, "activities"),
                       _s(spark, root, "session_attendance"), fact_payments(spark, root),
                       inputs.campaigns(spark, root))


def user_journey_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every user's events in one ordered timeline."""
    return user_journey_timeline_df(_s(spark, root, "activities"), _s(spark, root, "calls"),
                                    _s(spark, root, "session_attendance"),
                                    inputs.payments(spark, root))


def refund_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Refunds per reason, ignoring case and surrounding spaces."""
    return refund_reasons_df(_s(spark, root, "refunds"))


def refund_lag_report_df(fact_payments: DataFrame, current_payments: DataFrame,
                         refunds: DataFrame) -> DataFrame:
    """Days from payment to refund per payment mode, over refunds of known payments.

    Both times are local wall time. Refunds dated before their payment count
    separately (their lag is negative and left in the mean).
    """
    pay = (fact_payments.select("payment_id", "payment_datetime")
           .join(current_payments.select("payment_id", "payment_mode"), "payment_id"))
    lag_days = F.timestamp_diff("MICROSECOND", F.col("payment_datetime"), F.col("refund_datetime")) \
        / F.lit(86_400_000_000.0)
    return (refunds.where(F.col("payment_id").isNotNull()).select("payment_id", "refund_datetime")
            .join(pay, "payment_id")
            .groupBy("payment_mode")
            .agg(F.count(F.lit(1)).alias("refunds"), F.avg(lag_days).alias("avg_lag_days"),
                 F.max(lag_days).alias("max_lag_days"),
                 F.count_if(lag_days < 0).alias("refunds_before_payment")))


def refund_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """How long after payment refunds arrive, per payment mode."""
    return refund_lag_report_df(fact_payments(spark, root), inputs.payments(spark, root),
                                _s(spark, root, "refunds"))


def counselor_load_balance_df(calls: DataFrame, counselor_dim: DataFrame) -> DataFrame:
    """Weekly calls per counselor against the mean of their team that week.

    Each call counts for the team its counselor was in at call time; a
    counselor who moved mid-week appears once per team. ``load_ratio`` above 1
    means more calls than the team's average counselor.
    """
    rows = (calls.where(F.col("counselor_id").isNotNull() & F.col("call_datetime").isNotNull())
            .select("call_id", "counselor_id", "call_datetime"))
    teamed = latest_version_before(rows, counselor_dim, by="counselor_id", at="call_datetime",
                                   start="effective_start_date", take=["team_name"])
    week = F.date_trunc("week", F.col("call_datetime")).cast("date")
    per = (teamed.groupBy(week.alias("week"), F.col("team_name").alias("team"), "counselor_id")
           .agg(F.count(F.lit(1)).alias("calls")))
    # one row per counselor of a team in a week: a small window
    team_week = Window.partitionBy("week", "team")
    return (per.withColumn("team_avg_calls", F.avg("calls").over(team_week))
               .withColumn("load_ratio", (F.col("calls") / F.col("team_avg_calls")).cast("double")))


def counselor_load_balance(spark: SparkSession, root: str) -> DataFrame:
    """Weekly calls per counselor against their team's mean, to spot overloaded counselors."""
    return counselor_load_balance_df(_s(spark, root, "calls"), dim_counselors_scd2(spark, root))


#: Activity types that count as a meeting with the lead.
MEETINGS = ("MEETING_SCHEDULED", "MEETING_HELD")


def lead_response_time_df(opportunities: DataFrame, calls: DataFrame, activities: DataFrame,
                          current_campaigns: DataFrame) -> DataFrame:
    """Hours from a lead's creation to its first call or meeting at or after creation.

    Per assigned counselor and campaign platform (NULL groups of their own):
    leads, leads reached, mean and longest hours to the first touch. Calls and
    meetings are joined to one row per lead and reduced per lead before the
    final aggregate.
    """
    leads = opportunities.select("opportunity_id", "created_at", "assigned_counselor_id", "campaign_id")
    created = leads.select("opportunity_id", "created_at")
    touches = (calls.select("opportunity_id", F.col("call_datetime").alias("t"))
               .unionByName(activities.where(F.col("activity_type").isin(list(MEETINGS)))
                            .select("opportunity_id", F.col("activity_date").alias("t"))))
    first = (touches.where(F.col("opportunity_id").isNotNull() & F.col("t").isNotNull())
             .join(created, "opportunity_id")
             .where(F.col("t") >= F.col("created_at"))
             .groupBy("opportunity_id").agg(F.min("t").alias("first_touch")))
    camp = current_campaigns.select("campaign_id", "platform")
    per = (leads.join(first, "opportunity_id", "left").join(camp, "campaign_id", "left")
           .withColumn("hours", _hours(F.col("created_at"), F.col("first_touch"))))
    return (per.groupBy(F.col("assigned_counselor_id").alias("counselor_id"), "platform")
            .agg(F.count(F.lit(1)).alias("leads"), F.count("first_touch").alias("leads_reached"),
                 F.avg("hours").alias("avg_hours"), F.max("hours").alias("max_hours")))


def lead_response_time(spark: SparkSession, root: str) -> DataFrame:
    """Follow-up speed: hours from lead creation to first call or meeting, per counselor and platform."""
    return lead_response_time_df(_s(spark, root, "opportunities"), _s(spark, root, "calls"),
                                 _s(spark, root, "activities"), inputs.campaigns(spark, root))


#: Windows, in days after the first successful payment, for repeat payments.
RETENTION_DAYS = (30, 60, 90)


def campaign_cohort_retention_df(opportunities: DataFrame, current_payments: DataFrame,
                                 current_campaigns: DataFrame) -> DataFrame:
    """Per attributed campaign: first-time payers and the share paying again within
    30, 60 and 90 days of their first successful payment.

    Payments are reduced to per-user first payment and per-user repeat flags
    before joining the attribution, so a user with many payments is one row.
    """
    ok = current_payments.where((F.col("payment_status") == PAID) & F.col("user_id").isNotNull()
                                & F.col("payment_datetime").isNotNull())
    first = ok.groupBy("user_id").agg(F.min(F.struct("payment_datetime", "payment_id")).alias("f"))
    later = (ok.select("user_id", "payment_id", "payment_datetime").join(first, "user_id")
             .where(F.col("payment_id") != F.col("f.payment_id"))
             .withColumn("_days", F.timestamp_diff("MICROSECOND", F.col("f.payment_datetime"),
                                                   F.col("payment_datetime")) / F.lit(86_400_000_000.0))
             .groupBy("user_id")
             .agg(*[F.max(F.col("_days") <= d).alias(f"r{d}") for d in RETENTION_DAYS]))
    payers = first.select("user_id").join(later, "user_id", "left")
    att = first_campaign(opportunities).join(current_campaigns.select("campaign_id", "platform"),
                                             "campaign_id", "left")
    cohort = payers.join(att, "user_id")
    aggs = [F.count(F.lit(1)).alias("payers")]
    for d in RETENTION_DAYS:
        aggs.append(F.count_if(F.coalesce(F.col(f"r{d}"), F.lit(False))).alias(f"repeat_{d}d"))
    out = cohort.groupBy("campaign_id", "platform").agg(*aggs)
    return out.withColumns({f"share_{d}d": (F.col(f"repeat_{d}d") / F.col("payers")).cast("double")
                            for d in RETENTION_DAYS})


def campaign_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Repeat payment within 30, 60 and 90 days of each campaign's first-time payers."""
    return campaign_cohort_retention_df(_s(spark, root, "opportunities"),
                                        inputs.payments(spark, root), inputs.campaigns(spark, root))
