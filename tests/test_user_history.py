from pyspark.sql import functions as F

from leadlake import fs
from leadlake.plans import gold, inputs
from leadlake.plans.user_history import VERSIONS, apply_runs, commits, user_dimension


def test_each_run_is_one_commit_that_rewrites_only_its_users(spark, sf001, scratch):
    users = inputs.conformed(spark, sf001, "users").persist()
    runs = [r.run_id for r in users.select("run_id", "run_timestamp").distinct().orderBy("run_timestamp", "run_id").collect()]
    last, late = runs[-1], runs[len(runs) // 2]
    before = users.where(~F.col("run_id").isin(last, late))
    assert apply_runs(before, scratch) == len(runs) - 2
    assert apply_runs(users.where(F.col("run_id") != last), scratch) == 1  # a run that comes late
    assert apply_runs(users, scratch) == 1 and apply_runs(users, scratch) == 0
    assert [r.run_id for r in commits(spark, scratch).orderBy("commit").collect()] == [
        r for r in runs if r not in (last, late)] + [late, last]

    rewritten = spark.read.parquet(f"{scratch}/{VERSIONS}").groupBy("commit").agg(F.collect_set("user_id").alias("ids"))
    of_run = users.where("user_id IS NOT NULL AND updated_at IS NOT NULL").groupBy("run_id").agg(F.collect_set("user_id").alias("ids"))
    order = {r.run_id: r.commit for r in commits(spark, scratch).collect()}
    assert {r["commit"]: set(r.ids) for r in rewritten.collect()} == {order[r.run_id]: set(r.ids) for r in of_run.collect()}
    assert sorted(user_dimension(spark, scratch).collect()) == sorted(gold.users_scd2(users).collect())
    assert sorted(user_dimension(spark, scratch, until=len(runs) - 2).collect()) == sorted(gold.users_scd2(before).collect())
    users.unpersist()


def test_rows_of_an_unfinished_attempt_do_not_count(spark, sf001, scratch, monkeypatch):
    users = inputs.conformed(spark, sf001, "users")
    publish, left = fs.publish_marker, iter([None] * 3)

    def stops(*args):
        if next(left, "stopped") == "stopped":
            raise RuntimeError("stopped")
        publish(*args)

    monkeypatch.setattr(fs, "publish_marker", stops)
    try:
        apply_runs(users, scratch)
    except RuntimeError:
        monkeypatch.undo()
    assert commits(spark, scratch).count() == 3
    apply_runs(users, scratch)
    assert sorted(user_dimension(spark, scratch).collect()) == sorted(gold.users_scd2(users).collect())


def test_no_users(spark, sf001, scratch):
    assert apply_runs(inputs.conformed(spark, sf001, "users").limit(0), scratch) == 0
    assert user_dimension(spark, scratch).isEmpty()
