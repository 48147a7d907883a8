"""The layers Gold reads, computed from the landed tables under one root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlake.operators.conform import conform
from leadlake.plans import feeds, silver
from leadlake.sources.landed import read_table
from leadlake.spec import ENTITIES


def landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def conformed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every landed row of ``name``, cleaned and shifted, with its run lineage."""
    return conform(landed(spark, root, name), ENTITIES[name])


def silver_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return silver.silver_snapshot(spark, root, name)


def payments(spark: SparkSession, root: str) -> DataFrame:
    return feeds.payments_current(spark, root)


def campaigns(spark: SparkSession, root: str) -> DataFrame:
    return feeds.campaigns_current(spark, root)
