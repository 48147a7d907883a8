"""Land delivered feed records continuously as hourly JSON-lines files.

A stream of one feed's ``arrived_at, line`` records is written by the file sink
under ``<entity>/year=/month=/day=/hour=``: uncompressed text, one record per
line, flushed every trigger interval (60 seconds by default) and cut at a
record bound (about 5 MB of records). The sink's commit log makes each
micro-batch land exactly once, and earlier hours are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.columns import date_parts
from leadlake.sinks.bronze import RECORDS_PER_FILE


def start_landing(records: DataFrame, root: str, entity: str, checkpoint: str,
                  processing_time: str = "60 seconds", available_now: bool = False,
                  records_per_file: int = RECORDS_PER_FILE):
    """Start the landing stream of the feed ``entity``; returns the ``StreamingQuery``."""
    parts = date_parts(F.col("arrived_at"))
    out = records.select(*[parts[p].alias(p) for p in ("year", "month", "day", "hour")],
                         F.col("line").alias("value"))
    writer = (out.writeStream.format("text").option("path", f"{root}/{entity}")
              .option("checkpointLocation", checkpoint).option("compression", "none")
              .option("maxRecordsPerFile", records_per_file)
              .partitionBy("year", "month", "day", "hour"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()
