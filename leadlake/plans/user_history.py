"""The Type 2 user dimension, maintained run by run.

Each extraction run is one commit. It stores what the run observed and, for the users that it touches, their
rebuilt versions; all other users keep the rows of earlier commits. The dimension after any commit is
each user's rows from their latest commit until then. Many runs at once are rebuilt in one job, but stay
one commit each, in order, so the result is the same as if they had come day by day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake import fs
from leadlake.operators.history import scd2_after_each
from leadlake.plans import inputs
from leadlake.plans.gold import USER_TRACKED, surrogate_key
from leadlake.session import work_root
from leadlake.spec import RUN_ID, RUN_TS

COMMITS, OBSERVED, VERSIONS = "commits", "observed", "versions"
SCHEMAS = {
    COMMITS: "commit int, attempt string, run_id string",
    OBSERVED: "user_id long, updated_at timestamp_ntz, run_timestamp timestamp_ntz, email string, proper_name string, "
              "city string, attempt string, commit int",
    VERSIONS: "user_sk string, user_id long, email string, proper_name string, city string, effective_start_date timestamp_ntz, "
              "effective_end_date timestamp_ntz, is_active boolean, attempt string, commit int",
}


def commits(spark: SparkSession, store: str) -> DataFrame:
    """Number, attempt and run of every commit: one row for each extraction run."""
    rows = [(int(p.rpartition("/")[2]), *fs.read_marker(spark, p).split("\n"))
            for p in fs.matching(spark, f"{store}/{COMMITS}/[0-9]*")]
    return spark.createDataFrame(rows, SCHEMAS[COMMITS])


def _read(spark: SparkSession, store: str, part: str, done: DataFrame) -> DataFrame:
    """Rows of committed runs; what an attempt wrote without committing it is left out."""
    if not fs.exists(spark, f"{store}/{part}"):
        return spark.createDataFrame([], SCHEMAS[part]).drop("attempt")
    return (spark.read.schema(SCHEMAS[part]).parquet(f"{store}/{part}")
            .join(F.broadcast(done.select("attempt", "commit")), ["attempt", "commit"]).drop("attempt"))


def apply_runs(users: DataFrame, store: str) -> int:
    """Commit every run of ``users`` (conformed landed rows) that ``store`` doesn't have yet; returns their number.

    Runs are committed in order of their time, then id. A stop before the end costs the runs that weren't
    committed; the next call takes them up again.
    """
    spark = users.sparkSession
    done = commits(spark, store)
    seen = {r.run_id for r in done.collect()}
    runs = [r.run_id for r in users.select(RUN_ID, RUN_TS).distinct().orderBy(RUN_TS, RUN_ID).collect()]  # one a day
    runs = [r for r in dict.fromkeys(runs) if r not in seen]
    if not runs:
        return 0
    first, attempt = len(seen) + 1, str(uuid.uuid4())
    numbers = spark.createDataFrame([(r, first + i) for i, r in enumerate(runs)], f"{RUN_ID} string, commit int")
    observed = (users.where("user_id IS NOT NULL AND updated_at IS NOT NULL").join(F.broadcast(numbers), RUN_ID)
                .select("user_id", "updated_at", RUN_TS, *USER_TRACKED, "commit"))
    _write(observed, f"{store}/{OBSERVED}/attempt={attempt}")
    earlier = _read(spark, store, OBSERVED, done).join(observed.select("user_id").distinct(), "user_id", "left_semi")
    found = scd2_after_each(observed.unionByName(earlier), "user_id", "updated_at", USER_TRACKED, "commit", first)
    _write(found.withColumn("user_sk", surrogate_key(F.col("user_id"), F.col("effective_start_date"))),
           f"{store}/{VERSIONS}/attempt={attempt}")
    for i, run in enumerate(runs):
        number = f"{first + i:08d}"
        fs.publish_marker(spark, f"{store}/{COMMITS}/{number}", f"{store}/{COMMITS}/.{attempt}-{number}", f"{attempt}\n{run}")
    return len(runs)


def _write(rows: DataFrame, path: str) -> None:
    rows.hint("rebalance", F.col("commit")).write.partitionBy("commit").parquet(path)


def user_dimension(spark: SparkSession, store: str, until: int | None = None) -> DataFrame:
    """The dimension after the commit ``until``, or after the last."""
    done = commits(spark, store)
    versions = _read(spark, store, VERSIONS, done if until is None else done.where(F.col("commit") <= until))
    last = versions.groupBy("user_id").agg(F.max("commit").alias("commit"))
    return versions.join(last, ["user_id", "commit"]).select(
        "user_sk", "user_id", *USER_TRACKED, "effective_start_date", "effective_end_date", "is_active")


def dim_users_scd2_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The Type 2 user dimension, built by applying one landed run after another."""
    store = work_root(spark, "dim-users")
    apply_runs(inputs.conformed(spark, root, "users"), store)
    return user_dimension(spark, store)
