"""Hand-built edge cases for the cleaning, merge, feed, history and delivery operators."""

import datetime as dt

from pyspark.sql import functions as F

from leadlake.functions.columns import normalize_email, proper_name, restrict_domain, to_id, to_local
from leadlake.operators.history import as_of, observations, scd2, scd2_after_each
from leadlake.operators.merge import upsert_latest
from leadlake.plans import feeds, silver
from leadlake.spec import ACTIVITY_TYPES, ENTITIES

T = dt.datetime


def test_scalar_cleaning(spark):
    df = spark.createDataFrame(
        [(" A@B.Com ", "  mARY-jane o'NEIL jr. ", "12", "EMAIL_SENT"),
         (None, None, "12.0", "email_sent"), ("x@y.z\t", "élan", "12.7", None),
         (None, None, "x", " EMAIL_SENT"), (None, None, "", "NOTE")],
        "email string, name string, id string, t string")
    rows = df.select(normalize_email("email").alias("e"), proper_name("name").alias("p"),
                     to_id("id").alias("i"),
                     restrict_domain("t", ACTIVITY_TYPES, "OTHERS").alias("t")).collect()
    assert [r.e for r in rows] == ["a@b.com", None, "x@y.z\t", None, None]
    assert rows[0].p == "Mary-jane O'neil Jr." and rows[2].p == "Élan"
    assert [r.i for r in rows] == [12, 12, None, None, None]
    assert [r.t for r in rows] == ["EMAIL_SENT", "OTHERS", "OTHERS", "OTHERS", "OTHERS"]
    big = spark.createDataFrame([("9007199254740993.0",)], "id string").select(to_id("id")).first()[0]
    assert big == 9007199254740993


def test_zone_shift_is_applied_once_across_merges(spark):
    spec = ENTITIES["users"]
    ddl = spec.landed_ddl()
    r1 = spark.createDataFrame([(1, "a", "a@x", "c", T(2024, 1, 1, 8), T(2024, 1, 1, 20), "r1",
                                 T(2024, 1, 2, 1))], ddl)
    r2 = spark.createDataFrame([(2, "b", "b@x", "c", T(2024, 1, 1, 8), T(2024, 1, 1, 9), "r2",
                                 T(2024, 1, 3, 1))], ddl)
    first = silver.merge_runs(r1, spec)
    second = silver.merge_runs(r2, spec, first)
    got = {r.user_id: r.updated_at for r in second.collect()}
    assert got[1] == T(2024, 1, 2, 1, 30)
    assert got[2] == T(2024, 1, 1, 14, 30)


def _users(spark, rows):
    return spark.createDataFrame(rows, ENTITIES["users"].landed_ddl())


def test_version_rules(spark):
    spec = ENTITIES["users"]
    d = T(2024, 1, 1)
    rows = [
        (1, "old", None, None, d, T(2024, 1, 1, 10), "r1", T(2024, 1, 2)),   # close update: r2 wins
        (1, "new", None, None, d, T(2024, 1, 1, 11), "r2", T(2024, 1, 3)),
        (2, "keep", None, None, d, T(2024, 1, 1, 10), "r1", T(2024, 1, 2)),  # late row loses
        (2, "late", None, None, d, T(2024, 1, 1, 9), "r2", T(2024, 1, 3)),
        (3, "r1", None, None, d, T(2024, 1, 1, 10), "r1", T(2024, 1, 2)),    # equal: later run
        (3, "r2", None, None, d, T(2024, 1, 1, 10), "r2", T(2024, 1, 3)),
        (4, "nov", None, None, d, None, "r1", T(2024, 1, 2)),                 # users: dropped
    ]
    out = {r.user_id: r.name for r in silver.merge_runs(_users(spark, rows), spec).collect()}
    assert out == {1: "new", 2: "keep", 3: "r2"}
    # other tables keep a NULL version when nothing else exists for the key
    cspec = ENTITIES["counselors"]
    c = spark.createDataFrame([(7, "n", "Team A", "m", None, "r1", T(2024, 1, 2))], cspec.landed_ddl())
    assert silver.merge_runs(c, cspec).count() == 1


def test_merge_order_does_not_matter(spark):
    spec = ENTITIES["users"]
    d = T(2024, 1, 1)
    runs = [_users(spark, [(1, f"v{i}", None, None, d, T(2024, 1, 1, 10 + i % 2), f"r{i}",
                            T(2024, 1, 2 + i))]) for i in range(4)]
    one = silver.merge_runs(runs[0].unionByName(runs[1]).unionByName(runs[2]).unionByName(runs[3]), spec)
    step = None
    for r in reversed(runs):
        step = silver.merge_runs(r, spec, step)
    drop = ["ingested_datetime"]
    assert sorted(one.drop(*drop).collect()) == sorted(step.drop(*drop).collect())


def test_repeat_flags(spark):
    spec = ENTITIES["refunds"]
    rows = [(1, 10, 100, None, T(2024, 1, 1), "r1", T(2024, 1, 5)),
            (2, 10, 100, None, T(2024, 1, 2), "r1", T(2024, 1, 5)),
            (3, 10, 100, None, T(2024, 1, 3), "r1", T(2024, 1, 5)),
            (4, None, 100, None, T(2024, 1, 1), "r1", T(2024, 1, 5)),
            (5, None, 100, None, None, "r1", T(2024, 1, 5))]
    df = spark.createDataFrame(rows, spec.landed_ddl())
    flags = {r.refund_id: r.payment_id_discrepancy for r in silver.merge_runs(df, spec).collect()}
    assert flags == {1: "NO", 2: "YES", 3: "YES", 5: "NO", 4: "YES"}
    # a late refund dated earlier turns the old first refund into a repeat
    late = spark.createDataFrame([(0, 10, 1, None, T(2023, 12, 31), "r2", T(2024, 1, 6))], spec.landed_ddl())
    flags = {r.refund_id: r.payment_id_discrepancy
             for r in silver.merge_runs(late, spec, silver.merge_runs(df, spec)).collect()}
    assert flags[0] == "NO" and flags[1] == "YES"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "object_key string, arrived_at timestamp_ntz, line_no int, line string")


def test_feed_defaults_dedup_and_quarantine(spark):
    a, b = "payments/year=2025/month=01/day=01/hour=00/a.json", "payments/year=2025/month=01/day=01/hour=01/b.json"
    # made-up feed records for the test
    p1 = '{"payment_id": 1, "user_id": 5, "amount": 10, "payment_status": "FAILED", "payment_datetime": "2025-01-01 00:00:01.000001", "updated_at": "2025-01-01 00:00:02.000000"}'
    p1b = '{"payment_id": 1, "user_id": 5, "amount": 10, "payment_status": "SUCCESS", "payment_datetime": "2025-01-01 00:00:05.000000", "updated_at": "2025-01-01 00:00:06.000000", "payment_mode": "UPI", "failure_reason": null}'
    p1c = '{"payment_id": 1, "user_id": 5, "amount": 10, "payment_status": "SUCCESS", "payment_datetime": "2025-01-01 00:00:05.000000", "updated_at": "2025-01-01 00:00:07.000000", "new_field": 3}'
    lines = _lines(spark, [(a, T(2025, 1, 1), 1, p1), (a, T(2025, 1, 1), 2, p1b), (a, T(2025, 1, 1), 3, ""),
                           (a, T(2025, 1, 1), 4, '{"payment_id": 2, "user_'), (b, T(2025, 1, 1, 1), 1, p1c)])
    files = feeds.payment_files(lines, extras=feeds.extra_fields(lines, "payments")).collect()
    assert len(files) == 2
    fa = [r for r in files if r.object_key == a][0]
    assert fa.payment_status == "SUCCESS" and fa.payment_mode == "UPI" and fa.currency == "UNKNOWN"
    assert fa.failure_reason is None and fa.batch_id == "a.json" and fa.new_field is None
    assert [r for r in files if r.object_key == b][0].new_field == "3"
    cur = feeds.current_payments(lines).collect()
    assert len(cur) == 1 and cur[0].updated_at == T(2025, 1, 1, 0, 0, 7)
    bad = feeds.quarantined(lines, "payments").collect()
    assert [(r.object_key, r.line_no, r.error_type) for r in bad] == [(a, 4, "MALFORMED_JSON")]


def test_late_history_splits_an_interval(spark):
    ddl = "user_id bigint, updated_at timestamp_ntz, run_timestamp timestamp_ntz, email string, proper_name string, city string"
    t1, t2, t3 = T(2024, 1, 1), T(2024, 1, 2), T(2024, 1, 3)
    early = spark.createDataFrame([(1, t1, T(2024, 1, 5), "A", "N", "C"),
                                   (1, t3, T(2024, 1, 5), "A", "N", "C")], ddl)
    late = spark.createDataFrame([(1, t2, T(2024, 1, 6), "B", "N", "C")], ddl)
    tracked = ["email", "proper_name", "city"]
    dim = scd2(observations(early, "user_id", "updated_at", tracked), "user_id", "updated_at", tracked)
    assert dim.count() == 1
    rows = early.selectExpr("*", "1 AS n").union(late.selectExpr("*", "2 AS n"))
    dim2 = scd2_after_each(rows, "user_id", "updated_at", tracked, "n", since=2).drop("n")
    got = sorted((r.effective_start_date, r.email, r.effective_end_date, r.is_active) for r in dim2.collect())
    assert got == [(t1, "A", t2, False), (t2, "B", t3, False), (t3, "A", None, True)]
    full = scd2(observations(early.unionByName(late), "user_id", "updated_at", tracked),
                "user_id", "updated_at", tracked)
    assert sorted(full.collect()) == sorted(dim2.collect())


def test_as_of_takes_the_version_starting_at_the_fact(spark):
    versions = spark.createDataFrame([(1, T(2024, 1, 1), T(2024, 1, 2), "A"), (1, T(2024, 1, 2), None, "B")],
                                     "k bigint, s timestamp_ntz, e timestamp_ntz, team string")
    facts = spark.createDataFrame([(10, 1, T(2024, 1, 2)), (11, 1, T(2023, 1, 1)), (12, 2, T(2024, 1, 1))],
                                  "_fact_id bigint, k bigint, t timestamp_ntz")
    got = {r._fact_id: r.team for r in as_of(facts, versions, "k", "t", "s", "e", ["team"]).collect()}
    assert got == {10: "B", 11: None, 12: None}


def test_to_local_keeps_ntz(spark):
    df = spark.createDataFrame([(T(2024, 1, 1, 20),)], "t timestamp_ntz").select(to_local("t").alias("x"))
    assert df.schema["x"].dataType.simpleString() == "timestamp_ntz"
    assert df.first().x == T(2024, 1, 2, 1, 30)


def test_as_of_interval_matches_brute_force_with_gaps_and_a_hot_key(spark):
    import random

    from leadlake.operators.history import as_of_interval

    rnd = random.Random(11)
    t0 = T(2024, 1, 1)
    # versions of opportunities; an opportunity may move between users, leaving gaps
    versions = []
    for opp in range(40):
        t = t0
        for _ in range(rnd.randint(1, 5)):
            t = t + dt.timedelta(hours=rnd.randint(1, 50))
            versions.append((opp, rnd.choice([1, 1, 1, 2, 3]), t, rnd.randint(500, 505)))
    ends = {}
    for opp in range(40):
        vs = sorted(v for v in versions if v[0] == opp)
        for a, b in zip(vs, vs[1:] + [None]):
            ends[(a[0], a[2])] = None if b is None else b[2]
    vrows = [(o, u, s, ends[(o, s)], c) for o, u, s, c in versions]
    facts = [(i, rnd.choice([1, 1, 1, 2, 4, None]), t0 + dt.timedelta(hours=rnd.randint(-5, 260)))
             for i in range(1500)]
    V = spark.createDataFrame(vrows, "opportunity_id int, user_id int, s timestamp_ntz, e timestamp_ntz, c int")
    Fd = spark.createDataFrame(facts, "fid int, user_id int, t timestamp_ntz")
    got = {r.fid: (r.opportunity_id, r.c) for r in as_of_interval(
        Fd, V.withColumn("p", F.col("opportunity_id")), "user_id", "t", "s", "e",
        ["opportunity_id", "c"], ["p"]).collect()}
    assert len(got) == len(facts)
    for fid, u, t in facts:
        cand = [v for v in vrows if u is not None and v[1] == u and v[2] <= t and (v[3] is None or t < v[3])]
        want = max(cand, key=lambda v: (v[2], v[0])) if cand else None
        assert got[fid] == ((want[0], want[4]) if want else (None, None)), fid


def test_upsert_paths_agree(spark, sf001):
    from leadlake.operators.conform import conform, stamp
    from leadlake.operators.merge import upsert
    from leadlake.sources.landed import read_table

    spec = ENTITIES["refunds"]
    landed = read_table(spark, sf001, "refunds")
    cut = landed.agg(F.percentile_approx("run_timestamp", 0.7)).first()[0]
    prep = lambda df: stamp(conform(df, spec), spec, T(2025, 1, 1))
    base = upsert(None, prep(landed.where(F.col("run_timestamp") <= cut)), spec)
    new = prep(landed.where(F.col("run_timestamp") > cut))
    narrow = upsert(base, new, spec)
    wide = upsert(base, new, spec, max_broadcast_keys=0)
    assert sorted(narrow.collect()) == sorted(wide.collect())
    assert sorted(wide.collect()) == sorted(upsert(None, prep(landed), spec).collect())


def test_scd2_hot_key_path_equals_window_path(spark):
    import random

    rnd = random.Random(5)
    rows = []
    for k, n in ((1, 400), (2, 30), (3, 1)):
        t = T(2024, 1, 1)
        for _ in range(n):
            t = t + dt.timedelta(minutes=rnd.randint(1, 90))
            rows.append((k, t, rnd.choice(["a", "b", None]), rnd.choice(["x", "x", "y"])))
    obs = spark.createDataFrame(rows, "k bigint, v timestamp_ntz, a string, b string")
    plain = scd2(obs, "k", "v", ["a", "b"])
    split = scd2(obs, "k", "v", ["a", "b"], hot_threshold=20)
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(plain.collect(), key=key) == sorted(split.collect(), key=key)
    assert plain.where("is_active").count() == 3


def test_unknown_feed_fields_become_text_columns(spark):
    key = "payments/year=2025/month=01/day=01/hour=00/a.json"
    # made-up feed record for the test with two fields the parser does not know
    rec = '{"payment_id": 1, "payment_status": "SUCCESS", "payment_datetime": "2025-01-01 00:00:00", "x1": 5, "x2": "y"}'
    lines = _lines(spark, [(key, T(2025, 1, 1), 1, rec)])
    assert feeds.extra_fields(lines, "payments") == ["x1", "x2"]
    row = feeds.payment_files(lines, extras=["x1", "x2"]).first()
    assert (row.x1, row.x2) == ("5", "y")


def test_many_changed_keys_are_not_broadcast(spark, capsys):
    rows = spark.range(250_000).select("id", F.lit(1).alias("version"))
    upsert_latest(rows, rows, "id", [F.col("version").desc()]).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Broadcast" not in plan
