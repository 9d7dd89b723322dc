"""Specs of the order system's tables: keys, version order, layout and rules.

Each source table becomes one silver table holding the latest row per key.
Feeds order their versions by commit sequence and arrival time; the two
reference lists carry no sequence, so their rows compete by content alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tiermart.operators.latest import FEED_ORDER, latest_per_key
from tiermart.operators.quality import DROP, FAIL, WARN, Rule
from tiermart.sources.tables import SourceTables, schema_of

# The sixteen data-quality rules of the order system, by source table.
RULES: dict[str, tuple[Rule, ...]] = {
    "customer_feed": (
        Rule("valid_phone_length", "LENGTH(c_phone) = 15", WARN),
        Rule("valid_market_segment", "c_mktsegment IS NOT NULL", WARN),
        Rule("non_negative_balance", "c_acctbal >= 0", WARN),
    ),
    "lineitem_feed": (
        Rule("valid_quantity", "l_quantity >= 1 AND l_quantity <= 100", WARN),
        Rule("reasonable_tax", "l_tax < 0.15", WARN),
        Rule("reasonable_discount", "l_discount < 0.10", WARN),
    ),
    "nation_ref": (
        Rule("valid_nation_name", "n_name IS NOT NULL AND LENGTH(n_name) > 0", FAIL),
    ),
    "order_feed": (
        Rule("valid_orderstatus", "o_orderstatus IN ('F', 'P', 'O')", DROP),
        Rule(
            "valid_priority",
            "o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW')",
            DROP,
        ),
    ),
    "part_feed": (
        Rule("positive_size", "p_size > 0", FAIL),
        Rule("positive_retail_price", "p_retailprice > 0", WARN),
    ),
    "partsupp_feed": (
        Rule("sufficient_inventory", "ps_availqty >= 100", WARN),
        Rule("reasonable_cost", "ps_supplycost < 900", WARN),
    ),
    "region_ref": (
        Rule("valid_region_name", "r_name IS NOT NULL AND LENGTH(r_name) > 0", FAIL),
    ),
    "supplier_feed": (
        Rule("positive_supplier_balance", "s_acctbal >= 0", WARN),
        Rule("valid_supplier_name", "s_name IS NOT NULL", FAIL),
    ),
}


@dataclass(frozen=True)
class TableSpec:
    """How one source table becomes its silver table."""

    source: str  # source table name
    silver: str  # silver table name
    keys: tuple[str, ...]
    order_by: tuple[str, ...]  # version order before the whole-row tie-break
    cluster_by: tuple[str, ...]
    rules: tuple[Rule, ...]
    columns: str = ""  # names and types; those of a known source by default

    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.columns) if self.columns else schema_of(self.source)


SPECS: dict[str, TableSpec] = {
    s.source: s
    for s in (
        TableSpec("customer_feed", "customer", ("c_custkey",), FEED_ORDER,
                  ("c_mktsegment", "c_nationkey"), RULES["customer_feed"]),
        TableSpec("lineitem_feed", "lineitem", ("l_orderkey", "l_linenumber"), FEED_ORDER,
                  ("l_shipdate", "l_returnflag"), RULES["lineitem_feed"]),
        TableSpec("nation_ref", "nation", ("n_nationkey",), (),
                  ("n_regionkey",), RULES["nation_ref"]),
        TableSpec("order_feed", "orders", ("o_orderkey",), FEED_ORDER,
                  ("o_orderdate", "o_orderstatus"), RULES["order_feed"]),
        TableSpec("part_feed", "part", ("p_partkey",), FEED_ORDER,
                  ("p_type", "p_brand"), RULES["part_feed"]),
        TableSpec("partsupp_feed", "partsupp", ("ps_partkey", "ps_suppkey"), FEED_ORDER,
                  ("ps_suppkey",), RULES["partsupp_feed"]),
        TableSpec("region_ref", "region", ("r_regionkey",), (),
                  ("r_name",), RULES["region_ref"]),
        TableSpec("supplier_feed", "supplier", ("s_suppkey",), FEED_ORDER,
                  ("s_nationkey",), RULES["supplier_feed"]),
    )
}


def current(tables: SourceTables, source: str, used: Sequence[str] | None = None) -> DataFrame:
    """The latest row per key of a source table, with no rule applied. Name the
    columns ``used`` to leave out those behind them (see ``latest_per_key``)."""
    spec = SPECS[source]
    return latest_per_key(tables.read(source), spec.keys, spec.order_by, used)


def valid_current_orders(tables: SourceTables) -> DataFrame:
    """Latest row per order among the rows that pass both drop rules: a
    discarded newer change leaves the older valid row in place."""
    from tiermart.operators.quality import expect_or_drop

    spec = SPECS["order_feed"]
    return latest_per_key(expect_or_drop(tables.read("order_feed"), spec.rules), spec.keys, spec.order_by)
