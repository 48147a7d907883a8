"""The feed lane: delivered JSON lines to per-file Silver rows and current snapshots.

A delivered file is the set of lines sharing an ``object_key``. Blank lines are
skipped; a line that is not exactly one JSON object goes to quarantine. Records
are parsed with a declared schema (times stay text until parsed to
``timestamp_ntz``, unshifted), deduplicated within each file, and folded across
files into one current row per payment or campaign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.columns import (
    ingest_time, is_blank, is_json_object, object_base_name, to_ntz,
)
from leadlake.operators.dedup import latest
from leadlake.plans.silver import now_utc
from leadlake.sources.landed import read_table

#: Landed table holding each feed's delivered lines.
FEED_TABLES = {"payments": "payment_feed", "campaigns": "campaign_feed"}

#: Fields each feed is known to send, with the type they are parsed to.
PAYMENT_FIELDS = (("payment_id", "bigint"), ("user_id", "bigint"), ("amount", "bigint"),
                  ("payment_status", "string"), ("payment_datetime", "string"),
                  ("updated_at", "string"), ("payment_mode", "string"),
                  ("failure_reason", "string"), ("currency", "string"),
                  ("gateway_ref", "string"))
CAMPAIGN_FIELDS = (("campaign_id", "bigint"), ("platform", "string"), ("source", "string"),
                   ("daily_spend", "bigint"), ("clicks", "bigint"),
                   ("campaign_date", "string"), ("updated_at", "string"),
                   ("start_date", "string"), ("ad_format", "string"),
                   ("conversion_rate", "double"), ("region", "string"))
FIELDS = {"payments": PAYMENT_FIELDS, "campaigns": CAMPAIGN_FIELDS}

#: Default of a payment field that is absent or null.
UNKNOWN = "UNKNOWN"
MALFORMED = "MALFORMED_JSON"

LINE_COLS = ("object_key", "arrived_at", "line_no", "line")


def feed_lines(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Delivered lines of one feed: ``object_key, arrived_at, line_no, line``."""
    return read_table(spark, root, FEED_TABLES[entity]).select(*LINE_COLS)


def _schema(fields) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in fields)


def records(lines: DataFrame, entity: str) -> DataFrame:
    """Valid records with their delivery position and the known fields, typed."""
    fields = FIELDS[entity]
    parsed = (lines.where(~is_blank("line") & is_json_object("line"))
                   .withColumn("_r", F.from_json(F.trim("line"), _schema(fields))))
    cols = [F.col("object_key"), F.col("arrived_at"), F.col("line_no"), F.col("line")]
    cols += [F.col("_r")[n].alias(n) for n, _ in fields]
    return parsed.select(*cols)


def quarantined(lines: DataFrame, entity: str) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object, with where they came from."""
    return (lines.where(~is_blank("line") & ~is_json_object("line"))
                 .select(F.lit(entity).alias("entity"), "object_key", "line_no",
                         F.lit(MALFORMED).alias("error_type"), "line"))


def extra_fields(lines: DataFrame, entity: str) -> list[str]:
    """Top-level field names sent beyond the known ones: the columns a feed has gained."""
    known = [n for n, _ in FIELDS[entity]]
    keys = (lines.where(~is_blank("line") & is_json_object("line"))
                 .select(F.explode(F.json_object_keys("line")).alias("k"))
                 .where(~F.col("k").isin(known)).distinct().collect())
    return sorted(r.k for r in keys)


def _extra_names(extras: list[str], taken: list[str]) -> list[str]:
    """Column names for extra fields: ``extra_`` goes before one that, letter case aside, is taken."""
    names: list[str] = []
    for field in extras:
        name = field
        while name.lower() in {t.lower() for t in (*taken, *names)}:
            name = f"extra_{name}"
        names.append(name)
    return names


def _payment_columns() -> list:
    return [F.col("payment_id"), F.col("user_id"), F.col("amount"), F.col("payment_status"),
            to_ntz("payment_datetime").alias("payment_datetime"),
            to_ntz("updated_at").alias("updated_at"),
            F.coalesce("payment_mode", F.lit(UNKNOWN)).alias("payment_mode"),
            F.col("failure_reason"),
            F.coalesce("currency", F.lit(UNKNOWN)).alias("currency")]


#: Columns that every delivered payments file has in Silver.
PAYMENT_FILE_COLUMNS = (
    "object_key", "batch_id", "payment_id", "user_id", "amount", "payment_status", "payment_datetime",
    "updated_at", "payment_mode", "failure_reason", "currency", "gateway_ref", "source", "ingested_datetime")


def payment_files(lines: DataFrame, now=None, extras: list[str] = ()) -> DataFrame:
    """Silver rows of every delivered payments file.

    Within a file, one row per payment id (a missing id is one value): the
    record of latest ``payment_datetime``, NULL last, then the larger line
    number. Missing mode and currency become ``UNKNOWN``; the fields in ``extras``, beyond
    the known ones, are kept as text columns after the lineage columns. One whose name
    another column has, letter case aside, gets ``extra_`` before it.
    """
    fields = F.from_json("line", "map<string,string>")
    found = _payment_rows(lines, F.array(*[fields[F.lit(n)] for n in extras]).cast("array<string>"), now)
    names = _extra_names(extras, list(PAYMENT_FILE_COLUMNS))
    return found.select(*PAYMENT_FILE_COLUMNS, *[F.col("extras")[i].alias(n) for i, n in enumerate(names)])


def payment_outputs(lines: DataFrame, now=None) -> DataFrame:
    """The rows of :func:`payment_files` with a map ``extras`` of the fields beyond the known ones.

    No file's rows depend on what fields other files have.
    """
    known = F.array(*[F.lit(n) for n, _ in PAYMENT_FIELDS])
    others = F.map_filter(F.from_json("line", "map<string,string>"), lambda k, v: ~F.array_contains(known, k))
    return _payment_rows(lines, others, now).select(*PAYMENT_FILE_COLUMNS, "extras")


def _payment_rows(lines: DataFrame, extras: Column, now) -> DataFrame:
    typed = records(lines, "payments").select("object_key", "line_no", *_payment_columns(), F.col("gateway_ref"),
                                              extras.alias("extras"))
    best = latest(typed, ["object_key", "payment_id"],
                  [F.col("payment_datetime").desc_nulls_last(), F.col("line_no").desc()])
    return best.withColumns({"batch_id": object_base_name("object_key"), "source": F.lit("api_payments"),
                             "ingested_datetime": ingest_time(now or now_utc())})


def _campaign_columns() -> list:
    return [F.col("campaign_id"), F.col("platform"), F.col("source").alias("campaign_source"),
            F.col("daily_spend"), F.col("clicks"),
            F.col("campaign_date").try_cast("date").alias("campaign_date"),
            to_ntz("updated_at").alias("updated_at"),
            F.col("ad_format"), F.col("conversion_rate"), F.col("region")]


def campaign_files(lines: DataFrame, now=None) -> DataFrame:
    """Silver rows of every delivered campaigns file.

    Within a file, one row per campaign id: the record of latest ``updated_at``
    (NULL last); in a file where no record has it, the latest ``start_date``;
    where neither occurs, the first line. Remaining ties go to the larger line
    number. The record's own ``source`` is kept as ``campaign_source``.
    """
    from pyspark.sql import Window

    recs = records(lines, "campaigns")
    typed = recs.select("object_key", "line_no", *_campaign_columns(),
                        to_ntz("start_date").alias("start_date"))
    per_file = Window.partitionBy("object_key")
    has_upd = F.max(F.col("updated_at").isNotNull()).over(per_file)
    has_start = F.max(F.col("start_date").isNotNull()).over(per_file)
    typed = typed.withColumns({
        "_v": F.when(has_upd, F.col("updated_at")).when(has_start, F.col("start_date")),
        "_ln": F.when(has_upd | has_start, F.col("line_no")).otherwise(-F.col("line_no")),
    })
    best = latest(typed, ["object_key", "campaign_id"],
                  [F.col("_v").desc_nulls_last(), F.col("_ln").desc()])
    return best.select(
        "object_key", object_base_name("object_key").alias("batch_id"),
        "campaign_id", "platform", "campaign_source", "daily_spend", "clicks",
        "campaign_date", "updated_at", "ad_format", "conversion_rate", "region",
        F.lit("api_campaigns").alias("source"),
        ingest_time(now or now_utc()).alias("ingested_datetime"))


def current_payments(lines: DataFrame) -> DataFrame:
    """One current row per payment across every delivered file.

    Latest ``updated_at`` (NULL last), then latest ``payment_datetime``, then
    the latest delivery (arrival, object key, line). Records without an id are
    dropped. The result does not depend on which files were read first.
    """
    recs = records(lines, "payments").where(F.col("payment_id").isNotNull())
    typed = recs.select("arrived_at", "object_key", "line_no", *_payment_columns())
    best = latest(typed, ["payment_id"], [
        F.col("updated_at").desc_nulls_last(), F.col("payment_datetime").desc_nulls_last(),
        F.col("arrived_at").desc_nulls_last(), F.col("object_key").desc_nulls_last(),
        F.col("line_no").desc_nulls_last()])
    return best.select("payment_id", "user_id", "amount", "payment_status",
                       "payment_datetime", "updated_at", "payment_mode",
                       "failure_reason", "currency")


def current_campaigns(lines: DataFrame) -> DataFrame:
    """One current row per campaign across every delivered file."""
    recs = records(lines, "campaigns").where(F.col("campaign_id").isNotNull())
    typed = recs.select("arrived_at", "object_key", "line_no", *_campaign_columns())
    best = latest(typed, ["campaign_id"], [
        F.col("updated_at").desc_nulls_last(), F.col("arrived_at").desc_nulls_last(),
        F.col("object_key").desc_nulls_last(), F.col("line_no").desc_nulls_last()])
    return best.select("campaign_id", "platform", "campaign_source", "daily_spend", "clicks",
                       "campaign_date", "updated_at", "ad_format", "conversion_rate",
                       "region")


def field_usage(lines: DataFrame, entity: str) -> DataFrame:
    """Per top-level field: records sending it, how many as null, first and last arrival."""
    valid = lines.where(~is_blank("line") & is_json_object("line"))
    t = F.trim("line")
    exploded = valid.select(
        "arrived_at", F.from_json(t, "map<string,string>").alias("_m"),
        F.explode(F.array_distinct(F.json_object_keys(t))).alias("field"))
    return (exploded.groupBy("field")
                    .agg(F.count(F.lit(1)).alias("records"),
                         F.count_if(F.element_at("_m", F.col("field")).isNull()).alias("null_values"),
                         F.min("arrived_at").alias("first_arrival"),
                         F.max("arrived_at").alias("last_arrival"))
                    .select(F.lit(entity).alias("entity"), "field", "records", "null_values",
                            "first_arrival", "last_arrival"))


def delivery_tally(lines: DataFrame, entity: str) -> DataFrame:
    """Delivery results per feed: files (batches), records sent and records rejected."""
    blank = is_blank("line")
    ok = is_json_object("line")
    return lines.agg(
        F.lit(entity).alias("entity"),
        F.count_distinct("object_key").alias("batches"),
        F.count_if(~blank & ok).alias("sent"),
        F.count_if(~blank & ~ok).alias("failed"))


# ----------------------------------------------------------------------------- queries


def payments_current(spark: SparkSession, root: str) -> DataFrame:
    """One current row per payment across all delivered payment files."""
    return current_payments(feed_lines(spark, root, "payments"))


def campaigns_current(spark: SparkSession, root: str) -> DataFrame:
    """One current row per campaign across all delivered campaign files."""
    return current_campaigns(feed_lines(spark, root, "campaigns"))


def feed_payments_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Per-file Silver rows of the payments feed (bad lines go to quarantine)."""
    lines = feed_lines(spark, root, "payments")
    return payment_files(lines, extras=extra_fields(lines, "payments"))


def feed_campaigns_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Per-file Silver rows of the campaigns feed."""
    return campaign_files(feed_lines(spark, root, "campaigns"))


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines of both feeds, with entity, file and line number."""
    return quarantined(feed_lines(spark, root, "payments"), "payments").unionByName(
        quarantined(feed_lines(spark, root, "campaigns"), "campaigns"))


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which fields each feed sends, how often, how often null, first and last seen."""
    return field_usage(feed_lines(spark, root, "payments"), "payments").unionByName(
        field_usage(feed_lines(spark, root, "campaigns"), "campaigns"))


def delivery_totals(spark: SparkSession, root: str) -> DataFrame:
    """Batches, sent and failed records per feed."""
    return delivery_tally(feed_lines(spark, root, "payments"), "payments").unionByName(
        delivery_tally(feed_lines(spark, root, "campaigns"), "campaigns"))


def write_feed_files(lines: DataFrame, entity: str, silver_root: str, errors_root: str) -> None:
    """Write each delivered file's Silver rows and quarantine its malformed lines.

    Files without a valid record produce no Silver output; rerunning a file
    replaces its outputs.
    """
    from leadlake.sinks.feed_files import write_file_outputs, write_quarantine

    files = (payment_files(lines, extras=extra_fields(lines, "payments")) if entity == "payments"
             else campaign_files(lines))
    write_file_outputs(files, silver_root)
    bad = quarantined(lines, entity)
    if not bad.isEmpty():
        write_quarantine(bad, errors_root)
