"""Keyed master-data overrides laid over a base table.

Editors submit edits; valid ones are upserted into a keyed override table
(insert or replace, one commit, stamped), and readers see the base table with
each overridden column replaced where the override holds a value. A NULL in
an edit is stored as NULL, which lets the original value show through again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermart.operators.latest import latest_per_key
from tiermart.sources.lake import SnapshotTable


def classify_edits(
    edits: DataFrame,
    known_keys: DataFrame,
    key: str,
    domains: Mapping[str, Sequence[str]],
    id_col: str = "edit_id",
    unknown_reason: str = "unknown_key",
    invalid_reason: str = "invalid_value",
) -> DataFrame:
    """Each distinct edit with ``accepted`` and a rejection ``reason``.

    An edit is accepted when its key is among ``known_keys`` and every column
    in ``domains`` holds exactly one of the allowed values (NULL rejected).
    Repeated copies of one edit id appear once. The reason is NULL when
    accepted, ``unknown_reason`` for an unknown key, else ``invalid_reason``.
    """
    distinct_edits = latest_per_key(edits, (id_col,), ())
    keys = known_keys.select(F.col(key).alias("_known")).distinct().withColumn("_hit", F.lit(True))
    joined = distinct_edits.join(keys, F.col(key) == F.col("_known"), "left")
    known = F.coalesce(F.col("_hit"), F.lit(False))
    valid = F.lit(True)
    for col, allowed in domains.items():
        valid = valid & F.coalesce(F.col(col).isin(list(allowed)), F.lit(False))
    return joined.select(
        *distinct_edits.columns,
        (known & valid).alias("accepted"),
        F.when(~known, F.lit(unknown_reason))
        .when(~valid, F.lit(invalid_reason))
        .alias("reason"),
    )


def latest_edit_per_key(accepted: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """The last accepted edit per key by ``order_by`` (then the whole row)."""
    return latest_per_key(accepted, (key,), order_by)


def upsert_overrides(
    current: DataFrame,
    edits: DataFrame,
    key: str,
    columns: Sequence[str],
    stamp: Column,
) -> DataFrame:
    """Insert or replace by key; ``edits`` holds at most one row per key.

    The stored row takes the edit's values as given (NULL included) and
    ``updated_at = stamp``.
    """
    stamped = edits.select(key, *columns, stamp.alias("updated_at"))
    kept = current.join(edits.select(key), key, "left_anti")
    return kept.unionByName(stamped)


def apply_overrides(base: DataFrame, overrides: DataFrame, key: str, columns: Mapping[str, str]) -> DataFrame:
    """``base`` with each mapped column replaced by a non-NULL override.

    ``columns`` maps an override column to the base column it covers.
    Overrides of keys absent from ``base`` are ignored.
    """
    o = overrides.select(F.col(key).alias("_ok"), *[F.col(c).alias(f"_o_{c}") for c in columns])
    joined = base.join(o, F.col(key) == F.col("_ok"), "left")
    out = joined
    for over_col, base_col in columns.items():
        out = out.withColumn(base_col, F.coalesce(F.col(f"_o_{over_col}"), F.col(base_col)))
    return out.drop("_ok", *[f"_o_{c}" for c in columns])


class OverrideTable:
    """A keyed override table kept as atomic snapshot versions."""

    def __init__(self, snapshot: SnapshotTable, schema: str, key: str):
        self.snapshot = snapshot
        self.schema = schema
        self.key = key

    def load(self) -> DataFrame:
        """Create the table empty, with its columns, if absent; then read it."""
        spark = self.snapshot.spark
        from pyspark.sql import types as T

        st = T.StructType.fromDDL(self.schema)
        if self.snapshot.location() is None:
            self.snapshot.write_next(spark.createDataFrame([], st))
        return self.snapshot.read_or_empty(st)

    def upsert(self, edits: DataFrame, columns: Sequence[str], stamp: Column) -> DataFrame:
        """Apply one batch of per-key edits as a single new version."""
        current = self.load()
        merged = upsert_overrides(current, edits, self.key, columns, stamp)
        self.snapshot.write_next(merged, (self.key,))
        return self.load()
