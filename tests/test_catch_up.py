import datetime as dt

from pyspark.sql import functions as F

from leadlake.plans.catch_up import catch_up

DAY = dt.datetime(2025, 5, 1)
COLUMNS = "id long, name string, updated_at timestamp_ntz"
LOG = "table_name string, last_watermark timestamp_ntz, is_latest boolean, run_id string, run_timestamp timestamp_ntz"


def at(hours):
    return DAY + dt.timedelta(hours=hours)


def test_each_source_row_is_read_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(key):
        read.add(1)
        return True

    source = spark.createDataFrame([(i, "lead", at(i)) for i in range(20)], COLUMNS).where(counted("id"))
    report, errors = catch_up(spark, {"leads": source}, {}, {"leads": "id"}, f"{scratch}/control", f"{scratch}/bronze", spark.createDataFrame([], LOG))
    assert not errors and report.first().selected == 20 and read.value == 20
