"""Read landed tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlake import fs


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table ``<root>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(table_path(root, name))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return fs.exists(spark, table_path(root, name))
