"""Stable placement of documents on shards through a lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime. The shards take turns; each claims the first slot of its order
that is still free, until the table is full. So every shard owns as many slots
as any other, to within one, and when a shard is added or taken away most
slots keep their owner.

The table has ``SLOTS`` rows whatever the number of documents. It is broadcast,
and each document finds its shard by one lookup, without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm.texts import read

#: Slots of the table; a prime, and many times the number of shards.
SLOTS = 65_537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of each slot's owner."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    orders = []
    for name in shards:
        seed = int.from_bytes(hashlib.sha256(name.encode()).digest(), "big")
        orders.append((seed % slots, (seed >> 128) % (slots - 1) + 1))
    owner, tried, free = [-1] * slots, [0] * len(shards), slots
    while free:
        for shard, (first, step) in enumerate(orders):
            while owner[slot := (first + tried[shard] * step) % slots] >= 0:
                tried[shard] += 1
            owner[slot] = shard
            free -= 1
            if not free:
                break
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The table as rows of ``slot`` and ``shard``."""
    owners = ",".join(map(str, fill_slots(shards, slots)))
    rows = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    names = F.array(*[F.lit(s) for s in shards])
    return rows.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))


def place(docs: DataFrame, shards: Sequence[str], key: Column | None = None, slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot`` and ``shard``.

    ``key`` decides the slot and defaults to ``doc_id``. Rows with equal keys
    share a shard, and so do all rows whose key is NULL. All columns stay, but
    ones named ``slot`` or ``shard`` are replaced.
    """
    key = F.col("doc_id") if key is None else key
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    table = F.broadcast(slot_table(docs.sparkSession, shards, slots))
    return docs.drop("shard").withColumn("slot", slot).join(table, "slot").select(*[c for c in docs.columns if c.lower() not in ("slot", "shard")], "slot", "shard")


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Writes one folder per shard. Rows stay in the tasks that hold them, so
    a large shard is written by many tasks."""
    placed.write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 64) -> DataFrame:
    """The shard of every document."""
    return place(read(spark, folder, "documents").select("doc_id"), [f"shard-{i:04d}" for i in range(shards)])
