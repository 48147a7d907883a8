"""Writers for the feed lane: one Silver output per delivered file, and quarantine."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.sinks.objects import write_objects

_KEY_PARTS = r"^([^/]+)/year=([^/]+)/month=([^/]+)/day=([^/]+)/hour=([^/]+)/"


def _key_folders(key):
    return {name: F.regexp_extract(key, _KEY_PARTS, i + 1)
            for i, name in enumerate(("entity", "year", "month", "day", "hour"))}


#: Characters that can't stand in the name of a partition folder; Spark reads them back from ``%`` and their code.
_ESCAPED = "%" + "".join(map(chr, range(1, 32))) + "\"#'*/:=?\\\x7f{[]^"


def _folder(name: str, value: Column) -> Column:
    """The folder ``name=value`` of a partition, as Spark names it."""
    escaped = reduce(lambda v, c: F.replace(v, F.lit(c), F.lit(f"%{ord(c):02X}")), _ESCAPED, value)
    odd = value.rlike(f"[{re.escape(_ESCAPED)}]")
    return F.concat(F.lit(f"{name}="), F.when(F.coalesce(value, F.lit("")) == "", "__HIVE_DEFAULT_PARTITION__")
                    .when(odd, escaped).otherwise(value))


def _write(rows: DataFrame, folders: dict[str, Column], root: str) -> None:
    """Write the rows of each combination of ``folders`` as one file below ``root``, replacing an earlier one."""
    key = F.concat_ws("/", *[_folder(n, v) for n, v in folders.items()], F.lit("rows.parquet"))
    written = write_objects(rows.withColumn("_file", key).drop(*folders), root, "_file", "object_key")
    written.write.format("noop").mode("overwrite").save()


def write_file_outputs(files: DataFrame, silver_root: str) -> None:
    """Write per-file Silver rows under entity/year/month/day/hour/batch_id, mirroring
    the delivered file's key; rewriting a file replaces only its own output. A file's rows,
    at most a delivery buffer, are brought together, so each file has one output."""
    _write(files, _key_folders(F.col("object_key")) | {"batch_id": F.col("batch_id")}, silver_root)


def write_quarantine(bad: DataFrame, errors_root: str) -> None:
    """Write malformed lines under entity/error_type, one folder per source file."""
    _write(bad, {"entity": F.col("entity"), "error_type": F.col("error_type"),
                 "batch_id": F.substring_index("object_key", "/", -1)}, errors_root)
