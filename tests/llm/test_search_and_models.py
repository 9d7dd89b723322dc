import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from tiermart.llm import contamination, pieces, quality_model, simhash, toxicity
from tiermart.llm.components import components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], DOCS)


# ---- near duplicates


def _plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition():
    texts = [None, "", "  \n", "One", "ONE É two", "a b c d", "a b c d e", "x " * 500, " ".join(map(str, range(300)))]
    for text in texts:
        assert simhash.fingerprint(text) % (1 << 64) == _plain_fingerprint(text)


@pytest.mark.parametrize("paired", [1000, 1])
def test_components_match_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(12)}
    for value in list(values):
        for _ in range(12):
            for _ in range(rng.randint(0, 3)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"))
    root = {r.node: r.root for r in components(links).collect()}
    want, before = {v: v for v in values}, None
    while want != before:
        before = dict(want)
        for a in values:
            for b in values:
                if ((a ^ b) % (1 << 64)).bit_count() <= 4:
                    want[a] = want[b] = min(want[a], want[b])
    assert {v: root.get(v, v) for v in values} == want


def test_no_fingerprints_are_gathered_for_a_broadcast(spark, monkeypatch):
    plans, store = [], simhash.stored

    def noted(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, label)

    monkeypatch.setattr(simhash, "stored", noted)
    monkeypatch.setattr("tiermart.llm.components.stored", noted)
    text = " ".join(map(str, range(300)))
    noted(simhash.near_duplicates(_docs(spark, [text, text + " end", "another text", None])), "found")
    assert "SortMergeJoin" in "".join(plans)
    assert not [p for p in plans if "Broadcast" in p]


def test_no_ids_are_gathered_to_drop_near_duplicates(spark):
    long = " ".join(f"w{i}" for i in range(400))
    docs = _docs(spark, [long, long, "other words stand here"])
    for rows in (docs, docs.unionAll(docs)):
        kept = simhash.keep_one(rows)
        assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_one_document_of_a_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(400))
    docs = _docs(spark, [long, long, long + " end", "other words stand here", None, ""])
    docs = docs.unionAll(docs.where("doc_id = 0")).unionAll(docs.limit(1).withColumn("doc_id", F.lit(None).cast("bigint")))
    kept = simhash.keep_one(docs)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "3", "4", "None"]
    assert kept.columns == docs.columns
    assert simhash.keep_one(docs.limit(0)).count() == 0


# ---- benchmark items


def test_edit_distance_matches_the_table():
    rng = random.Random(1)
    for _ in range(300):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 9)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 14)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (a != b)))
            row = new
        assert contamination.best_match(item, text) == (min(row), row.index(min(row)))


def test_leaked_items_are_found_with_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards box with jolly zebras"
    edited = item.replace("quick", "qick").replace("lazy", "lazzy").upper()
    docs = _docs(spark, [f"before {item} after", f"x, {edited}! y", "the quick brown fox sleeps", None, "", item[:40]])
    items = spark.createDataFrame([(7, item), (8, None), (9, "short"), (10, " ?! ")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in contamination.find_items(docs, items).collect()}
    assert found == {(0, 7): 0, (1, 7): 2}
    kept = contamination.without_items(docs, items)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5] and kept.columns == docs.columns
    assert contamination.find_items(docs, items.limit(0)).count() == 0
    assert contamination.without_items(docs.limit(0), items).count() == contamination.find_items(docs.limit(0), items).count() == 0


def test_short_items_are_found_word_for_word(spark):
    docs = _docs(spark, ["So, what is the CAPITAL?", "what is the capitalist", "what is a capital", "Yes!", "yes and no", "capital"])
    items = spark.createDataFrame([(1, "What is the capital?"), (2, "yes"), (3, "and no")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.distance, r.passage) for r in contamination.find_items(docs, items).collect()}
    assert found == {(0, 1, 0, "what is the capital"), (3, 2, 0, "yes")}
    assert sorted(r.doc_id for r in contamination.without_items(docs, items).collect()) == [1, 2, 4, 5]


def _least_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_search_matches_comparing_everything(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 300)
    rng = random.Random(8)
    words = ["red", "fish", "swims", "down", "cold", "river", "a"]
    items = [" ".join(rng.choices(words, k=rng.randint(8, 14))) for _ in range(12)]
    texts = []
    for _ in range(60):
        text = list(" ".join(rng.choices(words, k=5)) + " " + rng.choice(items) + " " + " ".join(rng.choices(words, k=5)))
        for _ in range(rng.randint(0, 7)):
            text[rng.randrange(len(text))] = rng.choice("abcdefgh")
        texts.append("".join(text))
    docs, table = _docs(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    want = {}
    for i, text in enumerate(texts):
        for n, item in enumerate(items):
            if (distance := _least_distance(item, contamination.plain(text))) <= int(len(item) * contamination.EDIT_RATE):
                want[i, n] = distance
    assert {(r.doc_id, r.item_id): r.distance for r in contamination.find_items(docs, table).collect()} == want
    leaked = {i for i, _ in want}
    assert {r.doc_id for r in contamination.without_items(docs, table).collect()} == set(range(60)) - leaked
    assert 0 < len(leaked) < 60


# ---- token pieces

ODD_TEXTS = ["", " ", "  a", " \n b  c ", "▁ ▁a b▁c", "😀é\x00x\t　 y ﬁ", "a" * 3000, "日本語  x", "</s> <unk> <0x0A>", "ﬁ ① Ａ ½ｶﾞ "]


@pytest.mark.parametrize("rules", [None, "nmt_nfkc"])
def test_pieces_match_the_library_and_cover_the_text(rules):
    with open(pieces.model_file(), "rb") as f:
        proto = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    if rules:
        other = SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        proto.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(other).normalizer_spec)
    model = proto.SerializeToString()
    codec, library = pieces.PieceCodec(model), SentencePieceProcessor(model_proto=model)
    for text in ODD_TEXTS:
        ids, ends = codec.encode(text)
        assert ids.tolist() == library.encode(text, add_eos=True)
        assert codec.decode(ids) == library.decode(ids.tolist())
        assert (np.diff(ends) >= 0).all()
        if not rules:
            assert ends[-1] == len(text.encode())


def test_documents_are_coded_whole(spark):
    docs = _docs(spark, [None, *ODD_TEXTS]).withColumn("IDS", F.lit(1))
    rows = pieces.encode_documents(docs, pieces.model_file()).orderBy("doc_id").collect()
    assert rows[0].ids == [2] and [r.decoded for r in rows[1:4]] == ["", " ", "  a"]
    assert len(rows) == len(ODD_TEXTS) + 1


# ---- models


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return folder, spark.read.parquet(f"{folder}/labels.parquet").toPandas().set_index("doc_id")


def test_quality_on_held_out_documents(spark, tables):
    rows = quality_model.document_quality(spark, tables[0]).where("held_out").toPandas().set_index("doc_id")
    both = rows.join(tables[1], how="inner")
    assert (both["predicted"] == both["quality"]).mean() > 0.95


def test_pairs_are_summed_in_linear_time():
    rng = np.random.default_rng(0)
    size = quality_model.WORD_INPUTS + quality_model.STATISTICS
    model = quality_model.FactorisationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, 8)))
    inputs, values = quality_model.inputs_of("a b c a", None, quality_model._WordInputs())
    pairs = sum(
        model.factors[inputs[i]] @ model.factors[inputs[j]] * values[i] * values[j]
        for i in range(len(inputs)) for j in range(i)
    )
    assert np.isclose(model.logit(inputs, values), 0.3 + model.weights[inputs] @ values + pairs)


def test_toxicity_on_held_out_documents(spark, tables):
    rows = toxicity.document_toxicity(spark, tables[0]).where("held_out").toPandas().set_index("doc_id")
    both = rows.join(tables[1], how="inner")
    assert both.loc[both["toxic"] == 0, "predicted"].mean() < 0.02
    assert (both["predicted"] == both["toxic"]).mean() > 0.9


def test_misspelled_terms_and_context():
    reads = toxicity.SpellingAutomaton(["wretch$", "vermin$", "lostraxy"], known=["wrench"])
    assert [reads[w] for w in ("wretch", "wretsh", "wrech", "wretcch", "wrench", "retch", "wretched")] == [0, 1, 1, 1, None, None, None]
    assert (reads["lostraxyen"], reads["los"], reads[""], reads["w"]) == (0, None, None, None)
    said, quoted = toxicity.toxicity("you wretch", reads), toxicity.toxicity('he called it "wretch" in the term list', reads)
    assert quoted < toxicity.TOXIC < said
    assert toxicity.toxicity(None, reads) == toxicity.toxicity("", reads) == 0
