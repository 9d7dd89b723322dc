"""Scalar column functions used by the models and reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(key: Column | str) -> Column:
    """64-bit surrogate id: XXH64 with seed 42 of the key as an 8-byte long.

    Integer keys are widened to BIGINT first, because Spark hashes INT and
    BIGINT values differently.
    """
    return F.xxhash64(_col(key).cast("bigint"))


def lag_days(end: Column | str, start: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(_col(end), _col(start))


def month_of(d: Column | str) -> Column:
    """First day of the month, as a DATE."""
    return F.trunc(_col(d).cast("date"), "month")


def split_element(c: Column | str, sep: str, index: int) -> Column:
    """Element ``index`` (0-based) of the string split on a literal separator.

    A value without the separator gives the whole value; NULL stays NULL.
    """
    return F.get(F.split(_col(c), _regex_literal(sep)), index)


def _regex_literal(sep: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)


def decode_case(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Exact-match decode; any unmapped value, NULL included, gives NULL."""
    col = _col(c)
    out = None
    for code, label in mapping.items():
        out = (F.when(col == code, label) if out is None
               else out.when(col == code, label))
    return out if out is not None else F.lit(None).cast("string")


def decode_or_keep(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Exact-match decode that keeps unmapped values as they are."""
    col = _col(c)
    return F.coalesce(decode_case(col, mapping), col)


def net_amount(price: Column | str, discount: Column | str) -> Column:
    """``price * (1 - discount)``, exact in decimal arithmetic."""
    return _col(price) * (F.lit(1) - _col(discount))


def format_grouped(c: Column | str, prefix: str = "") -> Column:
    """Whole number with comma thousands separators, rounded half to even."""
    text = F.format_number(_col(c), 0)
    return F.concat(F.lit(prefix), text) if prefix else text


def format_currency_compact(c: Column | str) -> Column:
    """Dollar amount for headline tiles.

    From one billion: ``$1.2B``; from one million: ``$3.4M`` (one decimal,
    no separators); otherwise whole dollars with separators. Negative values
    are never shortened. Rounding is half to even.
    """
    v = _col(c)

    def short(divisor: float, suffix: str) -> Column:
        # Exact decimals: a binary fraction would miss ties.
        scaled = F.format_number(v.cast("decimal(28,2)") / F.lit(Decimal(divisor)), 1)
        return F.concat(F.lit("$"), F.regexp_replace(scaled, ",", ""), F.lit(suffix))

    return (
        F.when(v >= 1e9, short(1e9, "B"))
        .when(v >= 1e6, short(1e6, "M"))
        .otherwise(F.concat(F.lit("$"), F.format_number(v, 0)))
    )


# Compact suffixes for measure formats: thousands, millions, billions, trillions.
COMPACT_TIERS: tuple[tuple[float, str], ...] = (
    (1e12, "T"),
    (1e9, "B"),
    (1e6, "M"),
    (1e3, "K"),
)


def format_measure(
    c: Column | str,
    kind: str = "number",
    places: int = 0,
    compact: bool = False,
) -> Column:
    """Render a measure as text: plain number or US dollars, fixed decimal
    places, and optionally a compact K/M/B/T suffix by magnitude.

    NULL stays NULL. Negative values are shortened by their magnitude.
    """
    v = _col(c)
    prefix = "$" if kind == "currency" else ""

    def text(scaled: Column, suffix: str) -> Column:
        return F.concat(F.lit(prefix), F.format_number(scaled, places), F.lit(suffix))

    if not compact:
        return text(v, "")
    out = None
    for threshold, suffix in COMPACT_TIERS:
        cond = F.abs(v) >= threshold
        piece = text(v / F.lit(threshold), suffix)
        out = F.when(cond, piece) if out is None else out.when(cond, piece)
    return out.otherwise(text(v, ""))


def content_hash(columns: Sequence[str]) -> Column:
    """A hash of whole rows. Spark's hash skips NULLs, so this one also covers
    which columns are NULL."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
