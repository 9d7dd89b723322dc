"""Connected components of a graph held in a DataFrame.

Links are rewired in rounds toward the least node until every component is a
star around its least node. A round only aggregates and joins on nodes; the
driver sees two numbers a round. The joins are merge joins, because links take so
little room in files that Spark would gather millions on the driver to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.session import stored


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Hangs each node's larger neighbours on its least neighbour or itself."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Hangs each node and its smaller neighbours on the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least.hint("merge"), "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it reaches, for every node
    of ``links`` (``a``, ``b``) but the roots. Loops and repeated links are
    allowed; links with a NULL end are left out."""
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        links = stored(_smaller_to_least(_larger_to_least(links)), "links")
