"""Tables declared in files: new entries load new tables, bad ones stop."""

import json
import os

import pytest

from tiermart.operators.quality import RuleViolation
from tiermart.plans.order_system import SPECS
from tiermart.sources.lake import Lakehouse
from tiermart.sources.tables import SchemaMismatch
from tiermart.streaming import declared_tables

STOCK = {
    "source": "stock", "columns": "place STRING, amount INT, seen INT", "keys": ["place"], "order_by": ["seen"],
    "rules": [{"name": "known", "predicate": "amount >= 0", "action": "drop"}],
}


def declare(folder, name, **entry):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(json.dumps(entry) + "\n")


@pytest.fixture()
def shop(spark, scratch):
    """A source folder with two tables, an empty folder of entries and a lakehouse."""
    source = os.path.join(scratch, "source")
    spark.createDataFrame([("a", 1, 1), ("a", 5, 2), ("a", 5, 2), ("b", -1, 1), ("c", None, 1)], "place STRING, amount INT, seen INT").write.parquet(f"{source}/stock")
    spark.createDataFrame([(1,), (2,)], "id BIGINT").write.parquet(f"{source}/shelf")
    return source, os.path.join(scratch, "entries"), Lakehouse(spark, os.path.join(scratch, "lake"), "declared_")


def report(df):
    return sorted(map(tuple, df.collect()))


def test_a_new_entry_adds_a_table(spark, shop):
    source, entries, lake = shop
    declare(entries, "stock.json", **STOCK)
    assert report(declared_tables.load(spark, source, lake, entries, 1)) == [("stock", 1, 5, 2, 1)]
    declare(entries, "shelf.json", source="shelf", columns="id BIGINT", keys=["id"])
    spark.createDataFrame([("a", 2, 1), ("d", 9, 9)], "place STRING, amount INT, seen INT").write.mode("append").parquet(f"{source}/stock")
    assert report(declared_tables.load(spark, source, lake, entries, 2)) == [("shelf", 2, 2, 0, 2), ("stock", 1, 7, 2, 2)]
    assert report(spark.table("declared_silver.stock")) == [("a", 5, 2), ("d", 9, 9)]


def test_what_departs_from_its_entry_stops_the_run(spark, shop):
    source, entries, lake = shop
    declare(entries, "shelf.json", source="shelf", columns="id INT", keys=["id"])
    with pytest.raises(SchemaMismatch, match="table shelf"):
        declared_tables.load(spark, source, lake, entries, 1)
    declare(entries, "shelf.json", source="shelf", columns="id BIGINT", keys=["id"], rules=[{"name": "small", "predicate": "id < 2", "action": "fail"}])
    with pytest.raises(RuleViolation, match="small"):
        declared_tables.load(spark, source, lake, entries, 1)
    declare(entries, "other.json", source="shelf", columns="id BIGINT", keys=["id"])
    with pytest.raises(ValueError, match="declared twice"):
        declared_tables.read_entries(spark, entries)
    declare(entries, "other.json", source="other", columns="id BIGINT")
    with pytest.raises(ValueError, match="lacks"):
        declared_tables.read_entries(spark, entries)


def test_entries_keep_every_part_of_a_spec(spark, scratch):
    declared_tables.write_entries(spark, f"{scratch}/entries", SPECS.values())
    read = declared_tables.read_entries(spark, f"{scratch}/entries")
    assert set(read) == set(SPECS)
    for name, spec in SPECS.items():
        assert read[name].schema() == spec.schema()
        assert all(getattr(read[name], part) == getattr(spec, part) for part in ("silver", "keys", "order_by", "cluster_by", "rules"))
