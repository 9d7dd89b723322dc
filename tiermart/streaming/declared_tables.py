"""Bronze and silver tables that are declared in files, not in code.

A folder of JSON lines holds one entry per table: its columns, key, version order
and rules. Adding a line adds a table; the next run loads it from its first row on,
while the others go on where they stopped. An entry looks like this, on one line:

    {"source": "customer_edits", "silver": "customer_edits",
     "columns": "edit_id BIGINT, c_custkey BIGINT, edited_at TIMESTAMP",
     "keys": ["c_custkey"], "order_by": ["edited_at", "edit_id"],
     "rules": [{"name": "has_editor", "predicate": "editor IS NOT NULL", "action": "drop"}]}
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiermart.operators.quality import Rule, expect_or_drop
from tiermart.plans.order_system import TableSpec
from tiermart.sources import fs
from tiermart.sources.lake import Lakehouse
from tiermart.sources.tables import stream_table
from tiermart.streaming.bronze import BronzeFlow, await_flows, publish_bronze, read_bronze, stream_bronze
from tiermart.streaming.silver import SilverFlow

ENTRY = (
    "source STRING, silver STRING, columns STRING, keys ARRAY<STRING>, order_by ARRAY<STRING>, "
    "cluster_by ARRAY<STRING>, rules ARRAY<STRUCT<name: STRING, predicate: STRING, action: STRING>>"
)
FIRST_RUNS = "first_runs"


def write_entries(spark: SparkSession, folder: str, specs: Iterable[TableSpec]) -> None:
    """Add entries for ``specs`` to the files in ``folder``."""
    rows = [
        (s.source, s.silver, s.columns or ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in s.schema()),
         list(s.keys), list(s.order_by), list(s.cluster_by), [(r.name, r.predicate, r.action) for r in s.rules])
        for s in specs
    ]
    spark.createDataFrame(rows, ENTRY).coalesce(1).write.mode("append").json(folder)


def read_entries(spark: SparkSession, folder: str) -> dict[str, TableSpec]:
    """The declared tables by source name. Lists may be left out of an entry;
    the silver table is named like its source by default."""
    specs: dict[str, TableSpec] = {}
    reader = spark.read.schema(T.StructType.fromDDL(ENTRY)).option("mode", "FAILFAST")
    for e in reader.json(folder).collect():
        if not (e["source"] and e["columns"] and e["keys"]):
            raise ValueError(f"an entry in {folder} lacks its source, columns or keys: {e}")
        if e["source"] in specs:
            raise ValueError(f"table {e['source']} is declared twice in {folder}")
        rules = tuple(Rule(**r.asDict()) for r in e["rules"] or ())
        order_by, cluster_by = (tuple(e[c] or ()) for c in ("order_by", "cluster_by"))
        specs[e["source"]] = TableSpec(
            e["source"], e["silver"] or e["source"], tuple(e["keys"]), order_by, cluster_by or tuple(e["keys"]), rules, e["columns"]
        )
    return specs


def load(spark: SparkSession, source_dir: str, lake: Lakehouse, entries: str, run: int) -> DataFrame:
    """Bring new rows of every declared table through bronze into silver.

    Returns for each table the number of the ``run`` that first loaded it, its
    bronze rows, those that a drop rule keeps out, and its silver rows. A file with
    other columns than declared, or a broken fail rule, stops the run.
    """
    specs = read_entries(spark, entries)
    copies = {name: BronzeFlow(lake, name, spec.schema()) for name, spec in specs.items()}
    await_flows({n: f.start(stream_table(spark, source_dir, n, schema=f.schema)) for n, f in copies.items()}, copies)
    publish_bronze(lake, list(specs))
    flows = {name: SilverFlow(lake, spec) for name, spec in specs.items()}
    await_flows({n: f.start(stream_bronze(lake, n, copies[n].schema)) for n, f in flows.items()}, flows)

    reports = []
    for name, spec in specs.items():
        first = f"{lake.metrics_path(FIRST_RUNS)}/{name}"
        if not fs.exists(spark, f"{first}/_SUCCESS"):
            spark.range(1).select(F.lit(run).alias("run")).write.mode("overwrite").parquet(first)
        bronze = read_bronze(lake, name, spec.schema())
        # Each part fills its own columns of the table's one row.
        parts = [
            spark.read.parquet(first).select("run", F.lit(0).alias("all"), F.lit(0).alias("kept"), F.lit(0).alias("silver")),
            bronze.agg(F.lit(None), F.count("*"), F.lit(0), F.lit(0)),
            expect_or_drop(bronze, spec.rules).agg(F.lit(None), F.lit(0), F.count("*"), F.lit(0)),
            flows[name].read(spec.schema()).agg(F.lit(None), F.lit(0), F.lit(0), F.count("*")),
        ]
        reports.append(
            reduce(DataFrame.unionAll, parts).agg(F.max("run").alias("first_run"), F.sum("all").alias("bronze_rows"),
                                                  F.sum("all") - F.sum("kept"), F.sum("silver"))
            .toDF("first_run", "bronze_rows", "dropped_rows", "silver_rows").select(F.lit(name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionAll, reports)
