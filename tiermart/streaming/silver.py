"""Silver: rules, rule metrics and latest-row upserts, one micro-batch at a time.

Each micro-batch of a source stream goes through one ``foreachBatch`` call:

1. every rule is counted over the batch's rows (one aggregate);
2. the counts are written under the batch id (overwritten on a replay);
3. a fail rule with a violation aborts the query before any row is written;
4. drop rules remove their rows;
5. the surviving rows are merged into the silver table by key.

A batch rewrites the whole table as a new version, so large tables want few,
large batches: by default an update takes all that has arrived as one. The merge
is idempotent and keeps the latest row per key by a total order, so a replayed batch changes no row and any
split of the input into batches gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiermart.operators.quality import RuleViolation, expect_or_drop, raise_on_failures, rule_metrics
from tiermart.plans.order_system import TableSpec
from tiermart.sources.lake import Lakehouse
from tiermart.streaming.bronze import AVAILABLE_NOW, apply_trigger

METRICS_TABLE = "rule_metrics"


class SilverFlow:
    """Keeps one silver table in line with a stream of its source rows."""

    def __init__(self, lake: Lakehouse, spec: TableSpec):
        self.lake = lake
        self.spec = spec
        self.snapshot = lake.snapshot("silver", spec.silver)
        self.failure: RuleViolation | None = None

    def metrics_path(self, batch_id: int) -> str:
        return f"{self.lake.metrics_path(METRICS_TABLE)}/dataset={self.spec.source}/batch_id={batch_id}"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Rules, counts and the keyed merge for one micro-batch.

        The batch's files are read twice: counting needs few columns, and a cached
        batch would take the memory that the merge sorts in.
        """
        if self.spec.rules:
            self._check(batch, batch_id)
        kept = expect_or_drop(batch, self.spec.rules)
        self.snapshot.merge(kept, self.spec.keys, self.spec.order_by, self.spec.cluster_by)
        self.publish()
        self.snapshot.prune_own()

    def _check(self, batch: DataFrame, batch_id: int) -> None:
        """Count the rules, store the counts, and raise if a fail rule is broken."""
        counts = rule_metrics(batch, self.spec.source, self.spec.rules).collect()
        (
            batch.sparkSession.createDataFrame(
                counts, "dataset STRING, rule STRING, action STRING, passed BIGINT, failed BIGINT"
            )
            .drop("dataset")
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(self.metrics_path(batch_id))
        )
        try:
            raise_on_failures(self.spec.source, counts)
        except RuleViolation as exc:
            self.failure = exc
            raise

    def publish(self) -> None:
        """Point the silver table name at the current data."""
        location = self.snapshot.location()
        if location is not None:
            self.lake.publish("silver", self.spec.silver, location,
                              comment=f"Latest row per key of {self.spec.source}",
                              properties={"layer": "silver", "keys": ",".join(self.spec.keys)})

    def start(self, stream: DataFrame, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
        """Start the flow's streaming query with its own checkpoint."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.lake.checkpoint(f"silver/{self.spec.silver}")
        )
        return apply_trigger(writer, trigger).start()

    def read(self, schema) -> DataFrame:
        """The current table (empty, with ``schema``, if never written)."""
        return self.snapshot.read_or_empty(schema)


def read_rule_metrics(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """All per-batch rule counts written so far:
    ``batch_id, dataset, rule, action, passed, failed``."""
    root = lake.metrics_path(METRICS_TABLE)
    return spark.read.option("basePath", root).parquet(root).select(
        F.col("batch_id").cast("bigint"),
        F.col("dataset").cast("string"),
        "rule",
        "action",
        F.col("passed").cast("bigint"),
        F.col("failed").cast("bigint"),
    )
