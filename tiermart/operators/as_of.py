"""As-of join: each row meets the version that was known at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds of a key's timeline that one window covers.
BLOCK = 3600


def as_of(rows: DataFrame, at: str, versions: DataFrame, since: str, keys: Sequence[str], order_by: Sequence[str],
          used: Sequence[str]) -> DataFrame:
    """``rows`` with the columns ``used`` of the latest version of the same ``keys``
    among those that had arrived by the time ``at``, or NULL if none had.

    Versions arrived at ``since`` and are ranked by ``order_by``, then by all columns
    up to the last one used, so one that arrives late doesn't replace a later version
    that is already known. NULL keys and times match nothing.

    Rows and versions share one timeline per key, so no pairs of them are formed. It
    is cut into blocks; each gets the best version of all earlier ones, so a key with
    very many rows is spread over tasks.
    """
    columns = versions.columns[: 1 + max(versions.columns.index(c) for c in (*keys, *used))]
    version = F.struct(*[F.col(c).alias(f"_order{i}") for i, c in enumerate(order_by)], F.struct(*columns).alias("_row"))
    known = versions.where(F.col(since).isNotNull()).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col(since).alias("_at"), version.alias("_version")
    )
    for i in range(len(keys)):
        known = known.where(F.col(f"_key{i}").isNotNull())
    asking = rows.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col(at).alias("_at"), F.struct(*rows.columns).alias("_asks")
    )
    key = [f"_key{i}" for i in range(len(keys))]
    events = known.unionByName(asking, allowMissingColumns=True).withColumn("_block", F.floor(F.unix_seconds("_at") / BLOCK))

    by_key = Window.partitionBy(*key)
    earlier = F.max("_best").over(by_key.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    best = events.where(F.col("_at").isNotNull()).groupBy(*key, "_block").agg(F.max("_version").alias("_best"))
    carried = best.select(*key, "_block", earlier.alias("_carried"))

    in_block = F.max("_version").over(Window.partitionBy(*key, "_block").orderBy("_at"))
    same = [events[c].eqNullSafe(carried[c]) for c in (*key, "_block")]
    met = events.withColumn("_met", in_block).join(carried, same, "left").where(F.col("_asks").isNotNull())
    latest = F.greatest("_met", "_carried")
    return met.select("_asks.*", *[F.when(F.col("_at").isNotNull(), latest[f"_row"][c]).alias(c) for c in used])
