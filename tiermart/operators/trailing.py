"""Trailing-window distinct counts over calendar days.

Spark rejects distinct aggregates over window frames. Instead, each distinct
(group, value, day) is sent to the anchor days whose range contains it, and
these are counted with a grouped distinct count. The work is the distinct pairs
times the days of the range, all of it partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trailing_distinct(
    df: DataFrame,
    date_col: str,
    value_col: str,
    anchors: DataFrame,
    anchor_col: str,
    days: int = 7,
    include_current: bool = False,
    partition_cols: Sequence[str] = (),
    out_col: str = "trailing_count",
) -> DataFrame:
    """Distinct non-NULL ``value_col`` per anchor date over a trailing range.

    With ``include_current=False`` the range is ``anchor - days`` to
    ``anchor - 1``; otherwise ``anchor - days + 1`` to ``anchor``. ``anchors``
    holds one row per (``partition_cols``, ``anchor_col``); every anchor is
    returned, with 0 when its range is empty. Partition columns compare
    NULL-safely, so a NULL group has its own range.
    """
    parts = list(partition_cols)
    lo, hi = (0, days - 1) if include_current else (1, days)
    pairs = (
        df.where(F.col(value_col).isNotNull() & F.col(date_col).isNotNull())
        .select(*parts, F.col(value_col).alias("_value"), F.col(date_col).cast("date").alias("_day"))
        .distinct()
    )
    wanted_anchors = anchors.select(*parts, F.col(anchor_col).cast("date").alias("_at")).distinct()
    counted = _fan_out(pairs, wanted_anchors, parts, lo, hi, out_col)
    return counted.select(*parts, F.col("_at").alias(anchor_col), F.col(out_col).cast("bigint").alias(out_col))


def _null_safe_on(parts: Sequence[str], left: str, right: str):
    cond = F.col(f"{left}_at") == F.col(f"{right}_at")
    for p in parts:
        cond = cond & F.col(f"{left}{p}").eqNullSafe(F.col(f"{right}{p}"))
    return cond


def _fan_out(pairs: DataFrame, anchors: DataFrame, parts: list[str], lo: int, hi: int, out_col: str) -> DataFrame:
    fanned = pairs.select(
        *[F.col(p).alias(f"_f{p}") for p in parts],
        F.explode(F.sequence(F.date_add("_day", lo), F.date_add("_day", hi))).alias("_f_at"),
        "_value",
    )
    a = anchors.select(*[F.col(p).alias(f"_a{p}") for p in parts], F.col("_at").alias("_a_at"))
    hits = (
        fanned.join(a, _null_safe_on(parts, "_f", "_a"), "left_semi")
        .groupBy(*[f"_f{p}" for p in parts], "_f_at")
        .agg(F.count_distinct("_value").alias(out_col))
    )
    return (
        anchors.join(hits, _null_safe_on(parts, "", "_f"), "left")
        .select(*parts, "_at", F.coalesce(F.col(out_col), F.lit(0)).alias(out_col))
    )
