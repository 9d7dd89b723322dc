import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tiermart.functions.columns import format_currency_compact
from tiermart.sources.lake import Lakehouse, clustered_write
from tiermart.sources.tables import SchemaMismatch, read_table
from tiermart.streaming import medallion
from tiermart.streaming.bronze import await_flows, read_bronze, start_bronze


@pytest.fixture()
def regions(spark, sf0001, scratch):
    """A folder holding region_ref as two files."""
    path = os.path.join(scratch, "region_ref.parquet")
    read_table(spark, sf0001, "region_ref").repartition(2).write.parquet(path)
    return path


def test_files_with_an_old_modification_time_are_read(spark, regions, scratch):
    files = sorted(os.path.join(regions, f) for f in os.listdir(regions) if f.endswith(".parquet"))
    long_ago = time.time() - 400 * 86400
    os.utime(files[0], (long_ago, long_ago))
    lake = Lakehouse(spark, os.path.join(scratch, "lake"))
    got = medallion.silver_table(spark, scratch, "region_ref", lake)
    assert got.count() == read_table(spark, scratch, "region_ref").select("r_regionkey").distinct().count()


@pytest.mark.parametrize("change", [lambda d: d.drop("r_comment"), lambda d: d.withColumn("more", F.lit(1)),
                                    lambda d: d.withColumn("r_regionkey", F.col("r_regionkey").cast("string"))])
def test_a_file_with_another_schema_stops_a_running_stream(spark, regions, scratch, change):
    change(spark.read.parquet(regions).limit(1)).write.parquet(os.path.join(scratch, "other"))
    part = next(f for f in os.listdir(os.path.join(scratch, "other")) if f.endswith(".parquet"))
    lake = Lakehouse(spark, os.path.join(scratch, "lake"))
    queries, flows = start_bronze(spark, scratch, lake, ["region_ref"], trigger="1 second")
    queries["region_ref"].processAllAvailable()
    before = sorted(read_bronze(lake, "region_ref").collect())
    assert len(before) == 5
    os.link(os.path.join(scratch, "other", part), os.path.join(regions, "zz.parquet"))
    with pytest.raises(SchemaMismatch, match="table region_ref: .*zz.parquet"):
        await_flows(queries, flows)
    assert sorted(read_bronze(lake, "region_ref").collect()) == before
    # nor does a new run accept it
    with pytest.raises(SchemaMismatch, match="region_ref"):
        await_flows(*start_bronze(spark, scratch, lake, ["region_ref"]))
    assert sorted(read_bronze(lake, "region_ref").collect()) == before


def test_rows_of_one_cluster_value_are_written_by_many_tasks(spark, scratch):
    path = os.path.join(scratch, "clustered")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        clustered_write(spark.range(5000).withColumn("nation", F.lit(1)), path, ["nation"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) > 4


def test_currency_ties_round_to_even(spark):
    rows = spark.createDataFrame([(Decimal("1150000.00"),), (Decimal("1250000.00"),)], "v decimal(28,2)")
    assert [r[0] for r in rows.select(format_currency_compact("v")).collect()] == ["$1.2M", "$1.2M"]
