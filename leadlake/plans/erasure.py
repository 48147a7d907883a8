"""Erase a user from every landed table and feed, with their leads, payments and refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.columns import is_json_object
from leadlake.session import work_root
from leadlake.sinks import snapshots
from leadlake.sources.landed import read_table

LEAD, PAYMENT = "lead", "payment"

#: For each table, the columns that name the user, one of their leads or one of their payments.
NAMED_BY = {
    "users": {"user_id": None},
    "opportunities": {"user_id": None, "opportunity_id": LEAD},
    "lead_status_history": {"opportunity_id": LEAD},
    "activities": {"user_id": None, "opportunity_id": LEAD},
    "calls": {"user_id": None, "opportunity_id": LEAD},
    "session_attendance": {"user_id": None},
    "refunds": {"payment_id": PAYMENT},
    "payment_feed": {"line": None},
}

#: A user of the sales team's own tests.
HOUSE_USER = 100007


def _sent(field: str) -> Column:
    """A field of a delivered payment; NULL where the line isn't one JSON object."""
    return F.when(is_json_object("line"), F.from_json(F.trim("line"), f"{field} long")[field])


def erase(spark: SparkSession, user_id: int, landed: str, store: str) -> DataFrame:
    """Write every table without the rows of ``user_id``; returns the rows of each before and those erased.

    A table is read from its last version in ``store`` or, before the first, from the folder ``landed``, and its next
    version holds all other rows as they were. Which leads and payments are the user's is stored before the first
    table changes, since later the rows that tell are gone. So after a stop at any point the same call erases what is
    left. Running it again erases nothing and writes nothing. Versions and landed files from before still hold
    the user until they are removed.
    """
    def current(name: str) -> DataFrame:
        kept = snapshots.read_latest(spark, store, name)
        return read_table(spark, landed, name) if kept is None else kept

    owned = f"owned_by_{user_id}"
    found = current("opportunities").where(F.col("user_id") == user_id).select(F.lit(LEAD).alias("kind"), F.col("opportunity_id").alias("id"))
    found = found.union(current("payment_feed").where(_sent("user_id") == user_id).select(F.lit(PAYMENT), _sent("payment_id")))
    before = snapshots.latest(spark, store, owned)
    if before is not None:
        found = found.union(snapshots.read(spark, before))
    snapshots.commit(spark, store, owned, found.where("id IS NOT NULL").distinct(), previous=before)
    ids = snapshots.read_latest(spark, store, owned)

    report = []
    for name, columns in NAMED_BY.items():
        rows = current(name)
        gone = F.lit(False)
        marked = rows
        for column, kind in columns.items():
            if kind is None:
                gone = gone | F.coalesce((_sent("user_id") if column == "line" else F.col(column)) == user_id, F.lit(False))
            else:
                theirs = ids.where(F.col("kind") == kind).select(F.col("id").alias("_id"), F.lit(True).alias("_theirs"))
                marked = marked.join(theirs, F.col(column) == F.col("_id"), "left")
                gone = gone | F.col("_theirs").isNotNull()
        marked = marked.withColumn("_gone", gone)
        size, erased = marked.agg(F.count(F.lit(1)), F.count_if("_gone")).first()
        last = snapshots.latest(spark, store, name)
        if erased or last is None:
            snapshots.commit(spark, store, name, marked.where(~F.col("_gone")).select(*rows.columns), previous=last)
        report.append((name, size, erased))
    return spark.createDataFrame(report, "table_name string, rows long, erased long")


def erase_user(spark: SparkSession, root: str) -> DataFrame:
    """Erase the house user from copies of all landed tables."""
    return erase(spark, HOUSE_USER, root, work_root(spark, "erasure"))
