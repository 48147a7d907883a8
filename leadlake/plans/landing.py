"""Landing jobs: Bronze CSV runs of relational rows and hourly JSON-lines files of feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake import fs
from leadlake.functions.columns import is_blank
from leadlake.plans.feeds import FEED_TABLES, feed_lines
from leadlake.session import work_root
from leadlake.sinks.bronze import complete_runs, land_hourly, runs_in, write_runs
from leadlake.sources.bronze import read_runs
from leadlake.sources.landed import read_table


def csv_roundtrip(df: DataFrame, table_path: str) -> DataFrame:
    """Land ``df`` as headered CSV runs and read it back by header name, typed as before."""
    write_runs(df, table_path)
    complete_runs(df.sparkSession, table_path, runs_in(df))
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    back = read_runs(df.sparkSession, table_path, types)
    return back.select(*df.columns)


def bronze_csv_roundtrip(spark: SparkSession, root: str, table: str = "activities") -> DataFrame:
    """Every landed row of ``table`` written as Bronze CSV runs and read back unchanged."""
    target = f"{work_root(spark, 'bronze')}/{table}"
    return csv_roundtrip(read_table(spark, root, table), target)


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Delivered records of both feeds: every non-empty line with its arrival time."""
    parts = [feed_lines(spark, root, e).where(~is_blank("line"))
             .select(F.lit(e).alias("entity"), "arrived_at", "line") for e in FEED_TABLES]
    return parts[0].unionByName(parts[1])


def read_landed_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON-lines files read back as text, with their entity and arrival-hour folders."""
    reader = spark.read.schema("value string, year string, month string, day string, hour string").option("lineSep", "\n")
    return reduce(DataFrame.union, [
        reader.text(f"{path}/{e}").select(F.lit(e).alias("entity"), "year", "month", "day", "hour", F.col("value").alias("line"))
        for e in FEED_TABLES if fs.exists(spark, f"{path}/{e}")])


def feed_land_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Land delivered feed records under entity/year/month/day/hour and read them back."""
    target = f"{work_root(spark, 'landing')}/feeds"
    land_hourly(deliveries(spark, root), target)
    return read_landed_feeds(spark, target)


def run_feeds(spark: SparkSession, endpoints: dict[str, list[str]], send,
              limit: int = 1000, skip_by: str = "", complete: bool = False) -> DataFrame:
    """Fetch each feed's endpoints on the executors and deliver the records in chunks.

    ``endpoints`` maps an entity (``payments``, ``campaigns``) to its URLs;
    ``send(entity, lines) -> rejected`` is the delivery client. ``complete`` accepts endpoints that
    always send as many records as asked for; ``skip_by`` pages through those that can skip some. Returns one
    result row per delivered chunk.
    """
    from leadlake.sinks.delivery import deliver
    from leadlake.sources.rest import read_feed

    results = [deliver(read_feed(spark, urls, entity, limit, skip_by, complete), send)
               for entity, urls in endpoints.items()]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
