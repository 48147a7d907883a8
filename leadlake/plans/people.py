"""Which user accounts belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.columns import normalize_email
from leadlake.operators.components import connected_components
from leadlake.sources.landed import read_table


def accounts_by_person(users: DataFrame) -> DataFrame:
    """Each user_id of landed ``users`` rows with its person and the number of that person's accounts.

    Accounts that ever had the same email address, case and outer spaces aside, are one person's, and so are those that a
    chain of such accounts joins. ``person_id`` is the least user_id of the group. Each address ties its
    accounts to one of them, not to each other, so a very common address makes no more links than it has accounts.
    """
    owned = users.where("user_id IS NOT NULL").select("user_id", normalize_email("email").alias("email"))
    shared = owned.where("email <> ''").distinct()
    first = shared.groupBy("email").agg(F.min("user_id").alias("first"), F.count(F.lit(1)).alias("accounts")).where("accounts > 1")
    links = shared.join(first, "email").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links).withColumnRenamed("node", "user_id")
    people = owned.select("user_id").distinct().join(found, "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("person_id"))
    return people.join(people.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts")), "person_id").select(
        "user_id", "person_id", "accounts")


def same_person_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of one person, found by the email addresses that they ever shared."""
    return accounts_by_person(read_table(spark, root, "users"))
