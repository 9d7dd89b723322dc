"""Column functions: formats, decodes, keys and splits."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tiermart.functions.columns import (
    decode_case, decode_or_keep, format_currency_compact, format_grouped, format_measure,
    lag_days, month_of, split_element, surrogate_key,
)


def test_currency_compact_tiers_and_half_even_rounding(spark):
    df = spark.createDataFrame(
        [(Decimal("999999.50"),), (Decimal("1250000.00"),), (Decimal("999999999.00"),),
         (Decimal("-1234567.00"),), (Decimal("3758439620.06"),)],
        "v DECIMAL(28,2)",
    )
    out = [r[0] for r in df.select(format_currency_compact("v")).collect()]
    assert out == ["$1,000,000", "$1.2M", "$1000.0M", "$-1,234,567", "$3.8B"]


def test_grouped_whole_numbers(spark):
    df = spark.createDataFrame([(1234567,), (0,)], "v BIGINT")
    assert [r[0] for r in df.select(format_grouped("v")).collect()] == ["1,234,567", "0"]
    assert [r[0] for r in df.select(format_grouped("v", "$")).collect()] == ["$1,234,567", "$0"]


def test_measure_formats_compact_suffixes(spark):
    df = spark.createDataFrame([(15000.0,), (999.0,), (3758439620.06,), (None,)], "v DOUBLE")
    money = [r[0] for r in df.select(format_measure("v", "currency", 2, True)).collect()]
    count = [r[0] for r in df.select(format_measure("v", "number", 0, True)).collect()]
    assert money == ["$15.00K", "$999.00", "$3.76B", None]
    assert count == ["15K", "999", "4B", None]


def test_decodes(spark):
    df = spark.createDataFrame([("O",), ("X",), (None,)], "s STRING")
    labels = {"O": "Open", "P": "Pending", "F": "Fulfilled"}
    assert [r[0] for r in df.select(decode_case("s", labels)).collect()] == ["Open", None, None]
    assert [r[0] for r in df.select(decode_or_keep("s", labels)).collect()] == ["Open", "X", None]


def test_surrogate_key_is_the_same_for_int_and_long_keys(spark):
    df = spark.createDataFrame([(7, 7)], "i INT, l BIGINT")
    row = df.select(surrogate_key("i").alias("a"), surrogate_key("l").alias("b")).first()
    assert row["a"] == row["b"] == -2864211556195259663


def test_split_element_and_dates(spark):
    df = spark.createDataFrame([("1-URGENT", dt.date(1995, 3, 17)), ("URGENT", dt.date(1995, 3, 1)),
                                (None, None)], "p STRING, d DATE")
    out = df.select(split_element("p", "-", 0), month_of("d"), lag_days(F.lit(dt.date(1995, 3, 10)), "d")).collect()
    assert [tuple(r) for r in out] == [
        ("1", dt.date(1995, 3, 1), -7), ("URGENT", dt.date(1995, 3, 1), 9), (None, None, None)
    ]
