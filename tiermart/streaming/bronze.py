"""Bronze: append-only copies of the source tables, ingested incrementally.

A stream over each source table tells which files are new. Their schemas are
checked before any row is stored: a file that lacks a declared column, has another
one or another type stops the stream with an error that names the table. Then the
rows of the micro-batch are written, unchanged, to a folder of its own.

A batch that is run again after a failure replaces or skips its folder, so rows
are stored once. Each flow has its own checkpoint, so a restart resumes where the
last run stopped.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tiermart.sources import fs
from tiermart.sources.lake import Lakehouse
from tiermart.sources.tables import (
    ANY_AGE,
    MEDALLION_SOURCES,
    SchemaMismatch,
    check_files,
    schema_of,
    stream_table,
)

AVAILABLE_NOW = "available_now"


def apply_trigger(writer, trigger: str):
    """``available_now`` drains what is there and stops; any other value is
    a processing-time interval (for example ``"30 seconds"``) that keeps the
    query running."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def bronze_files(lake: Lakehouse, name: str) -> str:
    """The path pattern of all batches of a bronze table."""
    return lake.table_path("bronze", name) + "/batch-*"


class BronzeFlow:
    """Keeps one bronze table in line with the files of its source."""

    def __init__(self, lake: Lakehouse, name: str, schema: T.StructType | None = None):
        self.lake = lake
        self.name = name
        self.schema = schema or schema_of(name)
        self.failure: SchemaMismatch | None = None

    def process_batch(self, new_files: DataFrame, batch_id: int) -> None:
        """Check the new files, then store their rows."""
        spark, path = new_files.sparkSession, f"{self.lake.table_path('bronze', self.name)}/batch-{batch_id:010d}"
        if fs.exists(spark, f"{path}/_SUCCESS"):
            return
        files = [unquote(r[0]) for r in new_files.distinct().collect()]
        try:
            check_files(spark, self.name, self.schema, files)
        except SchemaMismatch as exc:
            self.failure = exc
            raise
        if files:
            spark.read.schema(self.schema).parquet(*files).write.mode("overwrite").parquet(path)

    def start(self, stream: DataFrame, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
        """Start the flow's streaming query with its own checkpoint. It reads no
        column of the files, only their names."""
        writer = stream.select("_metadata.file_path").writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.lake.checkpoint(f"bronze/{self.name}")
        )
        return apply_trigger(writer, trigger).start()


def start_bronze(
    spark: SparkSession,
    source_dir: str,
    lake: Lakehouse,
    tables: Sequence[str] = MEDALLION_SOURCES,
    trigger: str = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> tuple[dict[str, StreamingQuery], dict[str, BronzeFlow]]:
    """Start one append stream per table."""
    flows = {name: BronzeFlow(lake, name) for name in tables}
    streams = {name: stream_table(spark, source_dir, name, max_files_per_trigger) for name in tables}
    return {name: flows[name].start(streams[name], trigger) for name in tables}, flows


def publish_bronze(lake: Lakehouse, tables: Sequence[str] = MEDALLION_SOURCES) -> None:
    """Register each bronze table that has rows in the bronze namespace."""
    for name in tables:
        if fs.list_names(lake.spark, lake.table_path("bronze", name)):
            lake.publish("bronze", name, bronze_files(lake, name),
                         comment=f"Append-only copy of {name}", properties={"layer": "bronze"})


def read_bronze(lake: Lakehouse, name: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows of a bronze table; empty if it has none yet."""
    schema = schema or schema_of(name)
    if not fs.list_names(lake.spark, lake.table_path("bronze", name)):
        return lake.spark.createDataFrame([], schema)
    return lake.spark.read.schema(schema).parquet(bronze_files(lake, name))


def stream_bronze(lake: Lakehouse, name: str, schema: T.StructType | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append stream over a bronze table."""
    reader = lake.spark.readStream.schema(schema or schema_of(name)).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(bronze_files(lake, name))


def await_flows(queries: dict[str, StreamingQuery], flows: dict) -> None:
    """Wait for every flow. A failure surfaces as the error that the flow keeps: a
    broken rule or a wrong schema."""
    try:
        await_all(queries)
    except Exception:
        for flow in flows.values():
            if flow.failure is not None:
                raise flow.failure
        raise


def await_all(queries: dict[str, StreamingQuery]) -> None:
    """Wait for every query to finish; re-raise the first failure."""
    error = None
    for q in queries.values():
        try:
            q.awaitTermination()
        except Exception as exc:
            error = error or exc
    if error is not None:
        for q in queries.values():
            if q.isActive:
                q.stop()
        raise error
