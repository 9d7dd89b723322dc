"""Declared schemas of the source tables, and batch and stream scans over them.

Every source is read with its declared schema, never an inferred one: batch
reads skip footer-based inference and file streams require a fixed schema. A
source folder holds each table either as one parquet file ``<name>.parquet``
or as a folder of parquet files with that name; both layouts are read the same
way, and new files dropped into a table's folder are picked up by streams.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tiermart.sources import fs

# Change feeds of the operational order system, two fixed reference lists,
# customer master-data edits and the model registry.
SOURCE_SCHEMAS: dict[str, str] = {
    "order_feed": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, "
        "o_totalprice DECIMAL(18,2), o_orderdate DATE, o_orderpriority STRING, "
        "o_clerk STRING, o_shippriority INT, o_comment STRING, "
        "change_seq BIGINT, ingested_at TIMESTAMP"
    ),
    "lineitem_feed": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
        "l_quantity DECIMAL(18,2), l_extendedprice DECIMAL(18,2), "
        "l_discount DECIMAL(18,2), l_tax DECIMAL(18,2), l_returnflag STRING, "
        "l_linestatus STRING, l_shipdate DATE, l_commitdate DATE, "
        "l_receiptdate DATE, l_shipinstruct STRING, l_shipmode STRING, "
        "l_comment STRING, change_seq BIGINT, ingested_at TIMESTAMP"
    ),
    "customer_feed": (
        "c_custkey BIGINT, c_name STRING, c_address STRING, c_nationkey INT, "
        "c_phone STRING, c_acctbal DECIMAL(18,2), c_mktsegment STRING, "
        "c_comment STRING, change_seq BIGINT, ingested_at TIMESTAMP"
    ),
    "part_feed": (
        "p_partkey BIGINT, p_name STRING, p_mfgr STRING, p_brand STRING, "
        "p_type STRING, p_size INT, p_container STRING, "
        "p_retailprice DECIMAL(18,2), p_comment STRING, "
        "change_seq BIGINT, ingested_at TIMESTAMP"
    ),
    "supplier_feed": (
        "s_suppkey BIGINT, s_name STRING, s_address STRING, s_nationkey INT, "
        "s_phone STRING, s_acctbal DECIMAL(18,2), s_comment STRING, "
        "change_seq BIGINT, ingested_at TIMESTAMP"
    ),
    "partsupp_feed": (
        "ps_partkey BIGINT, ps_suppkey BIGINT, ps_availqty INT, "
        "ps_supplycost DECIMAL(18,2), ps_comment STRING, "
        "change_seq BIGINT, ingested_at TIMESTAMP"
    ),
    "nation_ref": "n_nationkey INT, n_name STRING, n_regionkey INT, n_comment STRING",
    "region_ref": "r_regionkey INT, r_name STRING, r_comment STRING",
    "customer_edits": (
        "edit_id BIGINT, c_custkey BIGINT, display_name STRING, "
        "market_segment STRING, edited_at TIMESTAMP, editor STRING"
    ),
    "model_runs": (
        "run_id STRING, experiment STRING, target_model STRING, status STRING, "
        "started_at TIMESTAMP, params STRUCT<n_estimators: INT, max_depth: INT, "
        "min_samples_leaf: INT, random_state: INT>, rmse DOUBLE, mae DOUBLE, "
        "r2 DOUBLE, model_path STRING"
    ),
    "model_versions": (
        "model_name STRING, version INT, run_id STRING, alias STRING, "
        "created_at TIMESTAMP"
    ),
}

# The eight tables of the order system that flow through bronze and silver.
MEDALLION_SOURCES: tuple[str, ...] = (
    "order_feed",
    "lineitem_feed",
    "customer_feed",
    "part_feed",
    "supplier_feed",
    "partsupp_feed",
    "nation_ref",
    "region_ref",
)


class SchemaMismatch(ValueError):
    """A source file does not carry the schema declared for its table."""


def schema_of(name: str) -> T.StructType:
    return T.StructType.fromDDL(SOURCE_SCHEMAS[name])


def _location(spark: SparkSession, source_dir: str, name: str) -> tuple[str, dict]:
    """Path and reader options for a table stored as a file or as a folder."""
    base = source_dir.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        if fs.is_dir(spark, candidate):
            return candidate, {}
    if fs.exists(spark, f"{base}/{name}.parquet"):
        # A single file: scan its folder, keeping only that file. Streams need
        # a folder, and this keeps batch and stream reads alike.
        return base, {"pathGlobFilter": f"{name}.parquet"}
    raise FileNotFoundError(f"table {name} not found under {source_dir}")


#: Files may arrive with any modification time, so none is too old to read.
ANY_AGE = "36500d"


def _same_fields(actual: T.StructType, declared: T.StructType) -> bool:
    def shape(st: T.StructType):
        return [(f.name, f.dataType.simpleString()) for f in st.fields]

    return shape(actual) == shape(declared)


#: Schemas that are read from file footers at a time.
FOOTERS = 16


def check_files(spark: SparkSession, table: str, declared: T.StructType, files: Iterable[str]) -> None:
    """Raise SchemaMismatch, naming the table and file, if one of ``files`` has not
    exactly the ``declared`` columns. Reads parquet footers only."""

    def footer(file: str) -> tuple[str, T.StructType]:
        return file, spark.read.parquet(file).schema

    with ThreadPoolExecutor(FOOTERS) as pool:
        for file, actual in pool.map(footer, files):
            if not _same_fields(actual, declared):
                raise SchemaMismatch(
                    f"table {table}: {file} has schema {actual.simpleString()}, declared {declared.simpleString()}"
                )


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Batch scan of a source table with its declared schema."""
    path, options = _location(spark, source_dir, name)
    return spark.read.schema(schema_of(name)).options(**options).parquet(path)


def stream_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Append stream over a source table with its declared schema."""
    path, options = _location(spark, source_dir, name)
    reader = spark.readStream.schema(schema or schema_of(name)).options(**options).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class SourceTables:
    """The tables of one source folder, read by logical name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        return stream_table(self.spark, self.source_dir, name, max_files_per_trigger)
