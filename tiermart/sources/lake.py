"""Where tables live: layer namespaces, clustered writes and snapshots.

A ``Lakehouse`` is a root folder with one namespace per layer (bronze,
silver, gold). Tables are parquet folders registered in the session catalog
as external tables, with a comment and properties.

A ``SnapshotTable`` is rewritten as a whole, each time into a new folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiermart.sources import fs

LAYERS = ("bronze", "silver", "gold")
#: How long a replaced version stays readable, in seconds.
RETENTION_SECONDS = 24 * 3600


def clustered_write(df: DataFrame, path: str, cluster_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ``df`` laid out by ``cluster_by``: range-partitioned and sorted,
    so files hold narrow ranges of the leading column and parquet min/max
    statistics let scans skip files. Adaptive execution sizes the partitions.
    Rows with equal cluster values are spread by their hash, so a value that
    many rows share is written by many tasks.
    """
    if cluster_by:
        df = df.repartitionByRange(*cluster_by, F.xxhash64(*df.columns)).sortWithinPartitions(*cluster_by)
    df.write.mode(mode).parquet(path)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Lakehouse:
    """A root folder with bronze, silver and gold namespaces."""

    def __init__(self, spark: SparkSession, root: str, namespace_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = namespace_prefix

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, flow: str) -> str:
        return f"{self.root}/_checkpoints/{flow}"

    def metrics_path(self, name: str) -> str:
        return f"{self.root}/_metrics/{name}"

    def snapshot(self, layer: str, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.table_path(layer, name))

    def publish(
        self,
        layer: str,
        name: str,
        location: str,
        comment: str = "",
        properties: Mapping[str, str] | None = None,
    ) -> str:
        """Register (or re-point) ``layer.name`` at ``location``; returns the
        qualified name. The namespace is created if absent."""
        ns = self.namespace(layer)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(ns)} LOCATION {_sql_string(self.root + '/' + layer)}"
        )
        qualified = f"{_quote(ns)}.{_quote(name)}"
        if self._is_plain_table(qualified):
            # The name never vanishes for readers.
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION {_sql_string(location)}")
            return f"{ns}.{name}"
        # External table: dropping it only forgets the name, never the files.
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        ddl = f"CREATE TABLE {qualified} USING parquet LOCATION {_sql_string(location)}"
        if comment:
            ddl += f" COMMENT {_sql_string(comment)}"
        if properties:
            props = ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in properties.items())
            ddl += f" TBLPROPERTIES ({props})"
        self.spark.sql(ddl)
        return f"{ns}.{name}"

    def _is_plain_table(self, qualified: str) -> bool:
        """Whether the name is taken by a table without partition columns;
        the catalog lists partitions only when a table is created."""
        catalog = self.spark.catalog
        return catalog.tableExists(qualified) and not any(c.isPartition for c in catalog.listColumns(qualified))

    def materialize(self, df: DataFrame, layer: str, name: str, cluster_by: Sequence[str] = (),
                    comment: str = "") -> DataFrame:
        """Rebuild a table in full as a new snapshot version and publish it."""
        snap = self.snapshot(layer, name)
        self.publish(layer, name, snap.write_next(df, cluster_by), comment)
        return snap.read()


class SnapshotTable:
    """A table that every write replaces as a whole, in a folder of its own.

    The newest complete folder is the table, so readers keep what they began
    with, and a lost writer leaves the table as it was. A table has one writer at
    a time, as a stream's checkpoint ensures; several at once need a catalog whose
    table format commits rows.
    """

    PREFIX = "version-"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: list[tuple[str, float]] = []  # folders this object wrote and when, oldest first

    def _folders(self) -> list[str]:
        """Folders of all versions, oldest first, complete or not."""
        names = fs.list_names(self.spark, self.path, dirs_only=True)
        return [f"{self.path}/{n}" for n in names if n.startswith(self.PREFIX)]

    def _number(self, folder: str) -> int:
        return int(folder.rsplit("/", 1)[1].split("-")[1])

    def _is_complete(self, folder: str) -> bool:
        return fs.exists(self.spark, f"{folder}/_SUCCESS")

    def versions(self) -> list[int]:
        """Numbers of the complete versions, ascending."""
        return [self._number(f) for f in self._folders() if self._is_complete(f)]

    def location(self) -> str | None:
        """The folder of the current version; None if never written."""
        return next((f for f in reversed(self._folders()) if self._is_complete(f)), None)

    def read(self) -> DataFrame | None:
        """The current version; None if never written."""
        folder = self.location()
        return None if folder is None else self.spark.read.parquet(folder)

    def read_or_empty(self, schema: T.StructType) -> DataFrame:
        """The current version, or no rows if never written."""
        folder = self.location()
        if folder is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folder)

    def write_next(self, df: DataFrame, cluster_by: Sequence[str] = ()) -> str:
        """Replace the table; returns its new folder."""
        number = max(map(self._number, self._folders()), default=0) + 1
        folder = f"{self.path}/{self.PREFIX}{number:020d}-{uuid.uuid4().hex[:8]}"
        clustered_write(df, folder, cluster_by)
        self._written.append((folder, time.monotonic()))
        return folder

    def merge(self, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str],
              cluster_by: Sequence[str] = ()) -> DataFrame:
        """Upsert ``changes`` by key, keeping the latest row of each; returns
        the table. Merging the same changes again changes no row."""
        from tiermart.operators.latest import merge_latest

        self.write_next(merge_latest(self.read_or_empty(changes.schema), changes, keys, order_by), cluster_by)
        return self.read_or_empty(changes.schema)

    def prune_own(self, min_age: float = RETENTION_SECONDS) -> None:
        """Delete versions this object wrote that were replaced at least
        ``min_age`` seconds ago; readers that began before must be done by
        then. Versions written by other runs are never touched."""
        while len(self._written) > 1 and time.monotonic() - self._written[1][1] >= min_age:
            fs.delete_tree(self.spark, self._written.pop(0)[0])
