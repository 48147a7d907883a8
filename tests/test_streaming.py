"""Streams over landed runs and delivered files equal the batch results, across restarts."""

import json
import pathlib

import pytest
from pyspark.sql import functions as F

from leadlake.plans import feeds
from leadlake.sources.landed import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.drop("ingested_datetime").collect())


def test_landing_stream_writes_each_record_once(spark, sf001, scratch):
    from leadlake.plans import landing
    from leadlake.streaming.landing_stream import start_landing

    sent = landing.deliveries(spark, sf001)
    sent.repartition(4).write.parquet(f"{scratch}/in")
    stream = (spark.readStream.schema("entity string, arrived_at timestamp_ntz, line string")
              .option("maxFilesPerTrigger", 2).parquet(f"{scratch}/in"))
    for _ in range(2):  # a restart with nothing new lands nothing again
        for entity in feeds.FEED_TABLES:
            start_landing(stream.where(F.col("entity") == entity), f"{scratch}/out", entity, f"{scratch}/ckpt/{entity}",
                          available_now=True).awaitTermination()
    back = landing.read_landed_feeds(spark, f"{scratch}/out")
    assert sorted(r.line for r in back.collect()) == sorted(r.line for r in sent.collect())
