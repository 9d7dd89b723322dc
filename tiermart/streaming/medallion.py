"""The medallion pipeline: bronze, silver and gold, incremental or batch.

``refresh`` moves new source rows through bronze (append streams), silver
(rules and keyed upserts in ``foreachBatch``) and then rebuilds gold
(dimensions and fact) from the current silver snapshots, in that order.
With the ``available_now`` trigger it drains what is there and stops; with a
processing-time trigger the streams keep running and gold is rebuilt on
request. Every flow has its own checkpoint under the lakehouse root, so a
stopped run resumes without loss or repeats, and a run with no new rows
changes nothing.

``batch_build`` is the batch variant: views over the sources, enriched
orders stored once, the three dimensions and the inner-joined fact, each
rebuilt in full, then checked for unique, non-NULL keys.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiermart.operators.latest import latest_per_key
from tiermart.operators.quality import rule_metrics
from tiermart.plans.order_system import RULES, SPECS
from tiermart.plans.star_schema import (
    GOLD_CLUSTER_BY,
    dim_customer,
    dim_part,
    dim_supplier,
    fact_order_batch,
    gold_tables,
    orders_enriched,
)
from tiermart.session import new_work_dir
from tiermart.sources import fs
from tiermart.sources.lake import Lakehouse
from tiermart.sources.tables import MEDALLION_SOURCES, SourceTables, schema_of, stream_table
from tiermart.streaming.bronze import AVAILABLE_NOW, BronzeFlow, await_flows, publish_bronze, read_bronze, start_bronze, stream_bronze
from tiermart.streaming.silver import SilverFlow, read_rule_metrics
from tiermart.streaming.updates import record_rule_counts

#: The unique key of each gold table.
GOLD_KEYS = {
    "dim_customer": ("customer_key",),
    "dim_part": ("part_key",),
    "dim_supplier": ("supplier_key",),
    "fact_order": ("order_header_code", "order_line_code"),
}
#: The sources whose silver tables each gold table is built from.
GOLD_SOURCES = {
    "dim_customer": ("customer_feed", "nation_ref", "region_ref"),
    "dim_part": ("part_feed",),
    "dim_supplier": ("supplier_feed", "nation_ref", "region_ref"),
    "fact_order": ("lineitem_feed", "order_feed", "partsupp_feed", "customer_feed", "part_feed", "supplier_feed"),
}


def _count(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count"
    )


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def silver_streams_from_bronze(lake: Lakehouse, sources: Sequence[str],
                               max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Append streams over the bronze tables, one per source."""
    return {s: stream_bronze(lake, s, max_files_per_trigger=max_files_per_trigger) for s in sources}


def start_silver(lake: Lakehouse, streams: dict[str, DataFrame], trigger: str = AVAILABLE_NOW
                 ) -> tuple[dict[str, StreamingQuery], dict[str, SilverFlow]]:
    """Start one silver flow per stream."""
    flows = {s: SilverFlow(lake, SPECS[s]) for s in streams}
    queries = {s: flows[s].start(streams[s], trigger) for s in streams}
    return queries, flows


def current_silver(spark: SparkSession, lake: Lakehouse) -> dict[str, DataFrame]:
    """Current silver tables by silver name (empty if never written)."""
    return {
        spec.silver: SilverFlow(lake, spec).read(schema_of(spec.source))
        for spec in SPECS.values()
    }


def refresh_gold(spark: SparkSession, lake: Lakehouse) -> dict[str, DataFrame]:
    """Rebuild the dimensions and the fact from current silver, publish them.

    The four rebuilds are independent jobs over the same silver tables, so
    they are submitted together and Spark schedules them side by side. If gold
    was built from the very files that silver has now, it is left as it is.
    """
    silver = current_silver(spark, lake)
    files = sorted(f for df in silver.values() for f in df.inputFiles())
    built_from = f"{lake.root}/gold/_built_from/{hashlib.sha256(chr(10).join(files).encode()).hexdigest()}"
    if fs.exists(spark, built_from):
        return {name: lake.snapshot("gold", name).read() for name in GOLD_KEYS}
    built = gold_tables(silver)

    def rebuild(item):
        name, df = item
        return name, lake.materialize(df, "gold", name, GOLD_CLUSTER_BY[name], comment=f"Gold {name}")

    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        gold = dict(pool.map(rebuild, built.items()))
    fs.touch(spark, built_from)
    return gold


@dataclass
class RunningPipeline:
    """Streams left running by a processing-time trigger."""

    spark: SparkSession
    lake: Lakehouse
    bronze: dict[str, StreamingQuery]
    silver: dict[str, StreamingQuery]
    flows: list[BronzeFlow | SilverFlow]

    def refresh_gold(self) -> dict[str, DataFrame]:
        """Publish bronze and rebuild gold. If a stream has failed, all are
        stopped and its error is raised: RuleViolation for a broken rule,
        SchemaMismatch for a file with another schema than declared."""
        for query in [*self.silver.values(), *self.bronze.values()]:
            if query.exception() is not None:
                self.stop()
                raise next((f.failure for f in self.flows if f.failure), query.exception())
        publish_bronze(self.lake)
        return refresh_gold(self.spark, self.lake)

    def stop(self) -> None:
        for q in [*self.bronze.values(), *self.silver.values()]:
            if q.isActive:
                q.stop()


def refresh(
    spark: SparkSession,
    source_dir: str,
    lake: Lakehouse,
    trigger: str = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
    update_id: int | None = None,
) -> DataFrame | RunningPipeline:
    """One incremental update of every layer, in dependency order.

    Returns ``layer, table_name, row_count`` per published table when the
    trigger drains and stops; a running pipeline otherwise. With an
    ``update_id``, the rules are counted over the rows that this update brings,
    also if it then fails (see ``rule_counts_by_update``).
    """
    bronze, copies = start_bronze(spark, source_dir, lake, MEDALLION_SOURCES, trigger, max_files_per_trigger)
    if trigger != AVAILABLE_NOW:
        streams = silver_streams_from_bronze(lake, MEDALLION_SOURCES, max_files_per_trigger)
        queries, flows = start_silver(lake, streams, trigger)
        return RunningPipeline(spark, lake, bronze, queries, [*copies.values(), *flows.values()])
    await_flows(bronze, copies)
    publish_bronze(lake)
    if update_id is not None:
        record_rule_counts(lake, silver_streams_from_bronze(lake, MEDALLION_SOURCES), update_id)
    streams = silver_streams_from_bronze(lake, MEDALLION_SOURCES, max_files_per_trigger)
    queries, flows = start_silver(lake, streams, AVAILABLE_NOW)
    await_flows(queries, flows)
    for flow in flows.values():
        flow.publish()
    gold = refresh_gold(spark, lake)
    counts = [_count(read_bronze(lake, s), layer="bronze", table_name=s)
              for s in MEDALLION_SOURCES]
    silver = current_silver(spark, lake)
    counts += [_count(silver[SPECS[s].silver], layer="silver", table_name=s) for s in MEDALLION_SOURCES]
    counts += [_count(df, layer="gold", table_name=name) for name, df in gold.items()]
    return _union(counts)


# ------------------------------------------------------------ batch build
def check_keys(df: DataFrame, model: str, keys: Sequence[str]) -> None:
    """Raise if a model's key is NULL or repeated (one aggregate pass)."""
    key = F.struct(*keys)
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("keys"),
        F.count_if(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])).alias("null_keys"),
    ).first()
    if row["null_keys"] or row["rows"] != row["keys"]:
        raise AssertionError(
            f"model {model}: {row['rows']} rows, {row['keys']} distinct keys, {row['null_keys']} NULL keys"
        )


BATCH_MODEL_KEYS = {
    "orders_enriched": ("o_orderkey",),
    "dim_customer_batch": ("customer_key",),
    "dim_part_batch": ("part_key",),
    "dim_supplier_batch": ("supplier_key",),
    "fact_order_batch": ("order_header_code", "order_line_code"),
}


def create_bronze_views(spark: SparkSession, source_dir: str, tables: Sequence[str] = MEDALLION_SOURCES,
                        prefix: str = "bronze_") -> list[str]:
    """One pass-through view per source table, hiding where it is stored;
    Catalyst inlines them, so they cost nothing at query time."""
    source = SourceTables(spark, source_dir)
    names = []
    for name in tables:
        source.read(name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def build_models(spark: SparkSession, source_dir: str, lake: Lakehouse) -> dict[str, DataFrame]:
    """Rebuild and store the batch models in dependency order, then check the
    key of each."""
    create_bronze_views(spark, source_dir)

    def view_current(source: str) -> DataFrame:
        spec = SPECS[source]
        return latest_per_key(spark.table(f"bronze_{source}"), spec.keys, spec.order_by)

    nations, regions = spark.table("bronze_nation_ref"), spark.table("bronze_region_ref")
    built: dict[str, DataFrame] = {}
    built["orders_enriched"] = lake.materialize(
        orders_enriched(view_current("order_feed"), view_current("customer_feed"), nations, regions),
        "silver", "orders_enriched", ("o_orderdate",))
    built["dim_customer_batch"] = lake.materialize(
        dim_customer(view_current("customer_feed"), nations, regions, with_id=False),
        "gold", "dim_customer_batch", ("customer_key",))
    built["dim_part_batch"] = lake.materialize(
        dim_part(view_current("part_feed"), with_id=False), "gold", "dim_part_batch", ("part_key",))
    built["dim_supplier_batch"] = lake.materialize(
        dim_supplier(view_current("supplier_feed"), nations, regions, with_id=False),
        "gold", "dim_supplier_batch", ("supplier_key",))
    built["fact_order_batch"] = lake.materialize(
        fact_order_batch(view_current("lineitem_feed"), built["orders_enriched"], view_current("partsupp_feed")),
        "gold", "fact_order_batch", ("calendar_order_key", "customer_key"))
    for name, df in built.items():
        check_keys(df, name, BATCH_MODEL_KEYS[name])
    return built


def batch_build(spark: SparkSession, source_dir: str, lake: Lakehouse) -> DataFrame:
    """Rebuild the batch models; ``model_name, row_count``."""
    return _union([_count(df, model_name=name) for name, df in build_models(spark, source_dir, lake).items()])


def missing_references(models: dict[str, DataFrame]) -> DataFrame:
    """Keys that the stored fact uses and its dimensions lack, with the number
    and price of their lines: ``dimension, missing_key, line_count,
    extended_price_usd``. Lines are summed per key before the lookup."""
    missing = []
    for dimension in ("customer", "part", "supplier"):
        key = f"{dimension}_key"
        used = models["fact_order_batch"].where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("order_extended_price_usd").cast("decimal(28,2)").alias("extended_price_usd"),
        )
        missing.append(
            used.join(models[f"dim_{dimension}_batch"].select(key), key, "left_anti")
            .select(F.lit(dimension).alias("dimension"), F.col(key).alias("missing_key"), "line_count", "extended_price_usd")
        )
    return _union(missing)


# ---------------------------------------------- jobs over a source folder
def bronze_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream every source into bronze and compare row counts with the sources."""
    lake = Lakehouse(spark, new_work_dir(spark, "lakehouse"))
    await_flows(*start_bronze(spark, source_dir, lake))
    publish_bronze(lake)
    tables = SourceTables(spark, source_dir)
    counts = []
    for s in MEDALLION_SOURCES:
        counts.append(_count(tables.read(s), table_name=s, layer="source"))
        counts.append(_count(read_bronze(lake, s), table_name=s, layer="bronze"))
    return _union(counts).groupBy("table_name").agg(
        F.sum(F.when(F.col("layer") == "source", F.col("row_count"))).alias("source_rows"),
        F.sum(F.when(F.col("layer") == "bronze", F.col("row_count"))).alias("bronze_rows"),
    )


def silver_table(spark: SparkSession, source_dir: str, source: str, lake: Lakehouse | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one source table into its silver table and return the table."""
    lake = lake or Lakehouse(spark, new_work_dir(spark, "lakehouse"))
    stream = stream_table(spark, source_dir, source, max_files_per_trigger)
    queries, flows = start_silver(lake, {source: stream}, AVAILABLE_NOW)
    await_flows(queries, flows)
    return flows[source].read(schema_of(source))


def silver_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders: drop rules, then the latest valid row per order."""
    return silver_table(spark, source_dir, "order_feed")


def silver_lineitem_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver order lines: warn rules, then the latest row per line."""
    return silver_table(spark, source_dir, "lineitem_feed")


def silver_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers: warn rules, then the latest row per customer."""
    return silver_table(spark, source_dir, "customer_feed")


def silver_part_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver parts: the size fail rule, the price warn rule, the latest row per part."""
    return silver_table(spark, source_dir, "part_feed")


def silver_supplier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver suppliers: the name fail rule, the balance warn rule, the latest row per supplier."""
    return silver_table(spark, source_dir, "supplier_feed")


def silver_partsupp_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver offers: warn rules, then the latest row per (part, supplier)."""
    return silver_table(spark, source_dir, "partsupp_feed")


def silver_nation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver nations: the name fail rule, one row per key."""
    return silver_table(spark, source_dir, "nation_ref")


def silver_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver regions: the name fail rule, one row per key."""
    return silver_table(spark, source_dir, "region_ref")


def record_expectations(spark: SparkSession, source_dir: str, lake: Lakehouse, update_id: str) -> DataFrame:
    """Count every rule over every row of the sources (counted before any
    drop or failure) and keep the counts under the update's id; returns
    ``dataset, rule, action, passed, failed`` read back from the record."""
    tables = SourceTables(spark, source_dir)
    counts = _union([rule_metrics(tables.read(s), s, RULES[s]) for s in MEDALLION_SOURCES])
    path = f"{lake.metrics_path('expectations')}/update_id={update_id}"
    counts.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("dataset", "rule", "action", "passed", "failed")


def expectation_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass and fail counts of every rule over every row of the sources."""
    lake = Lakehouse(spark, new_work_dir(spark, "lakehouse"))
    return record_expectations(spark, source_dir, lake, uuid.uuid4().hex).orderBy("dataset", "rule")


def rule_metrics_per_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all sources into silver and report the per-batch rule counts."""
    lake = Lakehouse(spark, new_work_dir(spark, "lakehouse"))
    streams = {s: stream_table(spark, source_dir, s) for s in MEDALLION_SOURCES}
    queries, flows = start_silver(lake, streams)
    await_flows(queries, flows)
    return read_rule_metrics(spark, lake).orderBy("batch_id", "dataset", "rule")


def medallion_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One incremental update of bronze, silver and gold into a fresh lakehouse."""
    return refresh(spark, source_dir, Lakehouse(spark, new_work_dir(spark, "lakehouse")))


def batch_medallion_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batch model build into a fresh lakehouse, with row counts."""
    return batch_build(spark, source_dir, Lakehouse(spark, new_work_dir(spark, "batch_lakehouse")))


def model_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the batch models, check their keys, and report missing references."""
    return missing_references(build_models(spark, source_dir, Lakehouse(spark, new_work_dir(spark, "batch_lakehouse"))))


def gold_table(spark: SparkSession, source_dir: str, name: str, lake: Lakehouse | None = None) -> DataFrame:
    """Bring the silver tables that a gold table needs up to date, then rebuild,
    store and publish it."""
    lake = lake or Lakehouse(spark, new_work_dir(spark, "lakehouse"))
    streams = {s: stream_table(spark, source_dir, s) for s in GOLD_SOURCES[name]}
    await_flows(*start_silver(lake, streams))
    built = gold_tables(current_silver(spark, lake))[name]
    return lake.materialize(built, "gold", name, GOLD_CLUSTER_BY[name], comment=f"Gold {name}")


def dim_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with ids, from silver customers, nations and regions."""
    return gold_table(spark, source_dir, "dim_customer")


def dim_part_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Part dimension with ids, from silver parts; a bad part size stops the job."""
    return gold_table(spark, source_dir, "dim_part")


def dim_supplier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier dimension with ids, from silver suppliers, nations and regions."""
    return gold_table(spark, source_dir, "dim_supplier")


def fact_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line fact over silver, with day lags and dimension ids; every current line is kept."""
    return gold_table(spark, source_dir, "fact_order")
