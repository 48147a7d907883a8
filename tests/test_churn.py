import datetime as dt
import random

from leadlake.plans import churn


def test_auc_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([0, 1]), round(rnd.random(), 2)) for i in range(400)]
    df = spark.createDataFrame(rows, "user_id bigint, churned int, risk_score double")
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(churn.roc_auc(df, "risk_score", "churned") - brute) < 1e-12


def test_every_paying_user_scored_once(spark, sf01):
    out = churn.churn_risk_model(spark, sf01)
    rows = out.collect()
    ids = [r.user_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert all(0.0 <= r.risk_score <= 1.0 for r in rows)
    auc = rows[0].holdout_auc
    assert auc is None or 0.0 <= auc <= 1.0
    from leadlake.plans import gold
    payers = gold.fact_payments(spark, sf01).where("payment_status = 'SUCCESS' AND user_id IS NOT NULL")
    assert set(ids) == {r.user_id for r in payers.select("user_id").distinct().collect()}


def test_known_signal_is_learned_from_before_the_cutoff(spark):
    # made-up users: those who miss their sessions ask for their money back later
    cutoff, rnd = dt.datetime(2025, 6, 1), random.Random(3)
    early, late = cutoff - dt.timedelta(days=9), cutoff + dt.timedelta(days=9)
    users = range(400)
    leaves = {u: rnd.random() < 0.4 for u in users}
    payments = spark.createDataFrame(
        [(u, u, "SUCCESS", 100, early) for u in users] + [(1000, 1000, "SUCCESS", 100, late)],
        "payment_id bigint, user_id bigint, payment_status string, paid_amount bigint, payment_datetime timestamp_ntz")
    refunds = spark.createDataFrame(
        [(u, 50, late) for u in users if leaves[u]] + [(u, 100, early) for u in users if not leaves[u]],
        "payment_id bigint, refund_amount bigint, refund_datetime timestamp_ntz")
    attendance = spark.createDataFrame(
        [(u, rnd.random() < (0.3 if leaves[u] else 0.7), early) for u in users for _ in range(6)]
        + [(u, leaves[u], late) for u in users for _ in range(50)],  # what follows must not count
        "user_id bigint, attended_flag boolean, joined_at timestamp_ntz")
    calls = spark.createDataFrame(
        [], "user_id bigint, call_outcome string, duration_seconds bigint, call_datetime timestamp_ntz")
    activities = spark.createDataFrame([], "user_id bigint, activity_type string, activity_date timestamp_ntz")
    features = churn.churn_features(payments, refunds, calls, attendance, activities, cutoff)
    rows = {r.user_id: r for r in features.collect()}
    assert all(rows[u].label == leaves[u] and rows[u].sessions_recorded == 6 and rows[u].known for u in users)
    assert not rows[1000].known and rows[1000].payments == 0
    scored = churn.train_and_score(features)
    assert scored.count() == 401 and scored.first().holdout_auc > 0.75
