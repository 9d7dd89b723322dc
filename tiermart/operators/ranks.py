"""Numbers the rows of each group without gathering a group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiermart.session import stored


def numbered(rows: DataFrame, group: str, order: list[str], label: str) -> DataFrame:
    """``rows`` with ``position``, counted from 0 in each ``group`` by the columns
    ``order``, and ``size``, the rows of the group.

    Rows are spread by range and written in order, so a row's place in its file
    tells its position once the rows before it in other files are counted. A group
    of any size is shared out over many tasks, as ranges also cut through it.
    Equal rows are numbered in any order. ``group`` must not be NULL.
    """
    # The ranges are chosen from a sample, which would compute unwritten rows twice.
    rows = stored(rows, f"{label}-rows")
    spread = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    written = stored(spread, label).withColumns(
        {"__file": F.col("_metadata.file_name"), "__row": F.col("_metadata.row_index")}
    )
    parts = written.groupBy("__file", group).agg(
        F.min("__row").alias("__first"), F.count("*").alias("__n"), F.min(F.struct(*order)).alias("__least")
    )
    # A group has one part a file, so these windows are small.
    whole = Window.partitionBy(group)
    before = F.sum("__n").over(whole.orderBy("__least", "__file").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(
        "__file", group, (F.coalesce(before, F.lit(0)) - F.col("__first")).alias("__shift"), F.sum("__n").over(whole).alias("size")
    )
    return (
        written.join(stored(parts, f"{label}-parts"), ["__file", group])
        .withColumn("position", F.col("__row") + F.col("__shift"))
        .select(*rows.columns, "position", "size")
    )
