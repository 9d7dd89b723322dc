"""Latest row per key (SCD Type 1) and keyed merges.

A change feed holds many versions of a key. The latest version is the one
with the highest sequence (NULL ranks lowest); ties fall to the next ordering
column, and finally to the row that is greatest when compared column by column
in schema order (NULL lowest). That total order makes the result independent
of batching, arrival order and replays: repeated rows collapse, and any split
of the feed into batches merged in turn gives the same table.

The reduction is an aggregate, not a window: ``max`` over a struct of the
ordering columns and the row. Spark computes it partially on every map
partition before the shuffle, so a key holding a large share of all rows is
reduced locally instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The ordering of versions in the change feeds: commit sequence, then arrival.
FEED_ORDER: tuple[str, ...] = ("change_seq", "ingested_at")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = FEED_ORDER,
    used: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the greatest by ``order_by``, then by the whole row.

    Columns and their order are unchanged. NULL keys form one group. With
    ``used``, columns behind the last of these are left out and never read:
    rows compare column by column, so the greatest row cut short is also the
    greatest of the rows cut short.
    """
    columns = df.columns
    if used is not None:
        columns = columns[: 1 + max(columns.index(c) for c in (*keys, *used))]
    # Keys and ordering columns are equal where the rest of a row decides, so
    # they are shuffled once and not again as part of the row.
    places = {c: f"_latest._order{i}" for i, c in enumerate(order_by)}
    rest = [c for c in columns if c not in places and c not in keys]
    places |= {c: f"_latest._rest{i}" for i, c in enumerate(rest)} | {c: c for c in keys}
    ranked = F.struct(
        *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order_by)],
        *[F.col(c).alias(f"_rest{i}") for i, c in enumerate(rest)],
        F.lit(True).alias("_seen"),
    )
    return df.groupBy(*keys).agg(F.max(ranked).alias("_latest")).select(*[F.col(places[c]).alias(c) for c in columns])


def merge_latest(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = FEED_ORDER,
) -> DataFrame:
    """Upsert ``changes`` into a one-row-per-key ``target``.

    New keys are inserted, and a stored row is replaced only when an incoming
    version outranks it; nothing is deleted and no history is kept. Because
    the target already holds the latest row per key, this equals the latest
    row per key over everything seen so far.
    """
    return latest_per_key(target.unionByName(changes), keys, order_by)
