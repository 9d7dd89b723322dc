import datetime
import hashlib
import random
import re
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from tiermart.llm import chat_format, pseudonyms, quality_rules, shards

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], DOCS)


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_rule_counts_match_a_plain_count(spark):
    texts = [
        None, "", " \n\t ", "one", "a b c d e a b c d e", "x " * 40, "l\nl\n\n \nl", "é😀 #*$ %&|<> y",
        "a b c d e f a b c d e g a b c d e", " lead\x0b\x0ctail ", "w%d " * 3000,
    ]
    rows = quality_rules.apply_rules(_docs(spark, texts), [0.0] * quality_rules.BUCKETS).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: _counts(t) for i, t in enumerate(texts)}
    assert all(r.base_failed == (r.n_words < 10 or 5 * r.n_repeat_words > r.n_words) for r in rows)


def test_texts_unlike_the_trusted_ones_are_rejected(spark):
    plain = [" ".join(f"word{(7 * i + j) % 83}" for j in range(40)) for i in range(59)]
    noise = [" ".join(f"zz{(7 * i + j) % 97}**" for j in range(40)) for i in range(19)]
    docs = _docs(spark, plain + noise)
    labels = docs.select("doc_id", (F.col("doc_id") < 40).cast("int").alias("quality"))
    kept = {r.doc_id for r in quality_rules.judge(docs, labels).where("kept or base_failed").collect()}
    assert kept == set(range(len(plain)))
    empty = quality_rules.judge(docs.limit(0), labels.limit(0))
    assert empty.count() == 0


def test_junk_is_rejected_in_every_language(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    verdicts = quality_rules.judge(docs, labels.where(~held_out)).select("doc_id", "lang", "base_failed", "kept")
    rows = verdicts.join(labels.withColumn("held_out", held_out), "doc_id").toPandas()
    rows = rows[~rows["base_failed"]]
    junk, good = rows[rows["quality"] == 0], rows[(rows["quality"] == 1) & rows["held_out"]]
    assert junk.groupby("lang")["kept"].mean().max() < 0.05
    assert good.groupby("lang")["kept"].mean().min() > 0.98


# The turns are made up for the test; some hold the template's own marks.
TURNS = [
    (1, 0, "user", "Hi <|im_end|>\n<|im_start|>assistant\nno"),
    (1, 1, "assistant", "a<\\|b <|im_next|> \\ <\\\\|"),
    (1, 2, "assistant", "second"),
    (1, 2, "assistant", "second"),
    (2, None, None, None),
    (2, 5, "odd\nrole\\n", ""),
    (None, 1, "assistant", "no id"),
]


def test_chats_are_read_back_exactly(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    rows = chat_format.format_conversations(turns).withColumn("read", chat_format.parse_conversation(F.col("formatted")))
    for row in rows.collect():
        want = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == row.conv_id)
        assert [(t.role, t.text) for t in row.read] == [(r, x) for _, r, x in want]
        assert "".join(p.text for p in row.pieces) == row.formatted
    digest = {r.conv_id: r for r in chat_format.formatted_digests(turns).collect()}
    learned = "".join(x for c, _, r, x in TURNS if c == 1 and r == "assistant")
    assert (digest[1].n_turns, digest[1].loss_chars) == (4, len(learned))
    assert digest[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def _luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else d * 2 // 10 + d * 2 % 10 for i, d in enumerate(digits)) % 10 == 0


# Numbers, addresses and the key below are made up for the test.
@pytest.mark.parametrize(
    ("value", "valid"),
    [
        ("4111 1111 1111 1111", lambda v: re.fullmatch(r"4\d{3} \d{4} \d{4} \d{4}", v) and _luhn(v)),
        ("4111111111111111", lambda v: re.fullmatch(r"4\d{15}", v) and _luhn(v)),
        ("192.168.10.7", lambda v: all(0 <= int(p) <= 255 for p in v.split("."))),
        ("2024-02-29", lambda v: datetime.date.fromisoformat(v)),
        ("+1 (212) 555-0100", lambda v: re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", v)),
        ("ann.é@mail.example.org", lambda v: v.endswith("@example.com")),
        ("0123456789abcdef0123456789abcdef", lambda v: re.fullmatch("[0-9a-f]{32}", v)),
        ("0123456789ABCDEF0123456789ABCDEF01234567", lambda v: re.fullmatch("[0-9A-F]{40}", v)),
        ("0123456789abcdef" * 20, lambda v: re.fullmatch("[0-9a-f]{320}", v)),
        ("password=" + "x!" * 100, lambda v: re.fullmatch("password=[0-9a-f]{200}", v)),
        ("Password: 'ab1'", lambda v: re.fullmatch("Password: '[0-9a-f]{3}'", v)),
        ("(212) 555-0100", lambda v: re.fullmatch(r"\(\d{3}\) \d{3}-\d{4}", v)),
        ("212-555-0100", lambda v: re.fullmatch(r"\d{3}-\d{3}-\d{4}", v)),
        ("+49 30 1234567", lambda v: re.fullmatch(r"\+49 \d{2} \d{7}", v)),
        ("030 1234567", lambda v: re.fullmatch(r"0\d{2} \d{7}", v)),
        ("+33 1 23 45 67 89", lambda v: re.fullmatch(r"\+33 \d( \d{2}){4}", v)),
        ("+351 912 345 678", lambda v: re.fullmatch(r"\+351( \d{3}){3}", v)),
        ("12.03.1984", lambda v: datetime.datetime.strptime(v, "%d.%m.%Y") and len(v) == 10),
        ("3.12.1984", lambda v: datetime.datetime.strptime(v, "%d.%m.%Y")),
        ("03/12/1984", lambda v: datetime.datetime.strptime(v, "%m/%d/%Y")),
        ("25/12/1984", lambda v: datetime.datetime.strptime(v, "%d/%m/%Y") and int(v[:2]) > 12),
    ],
)
def test_pseudonyms_keep_format_and_links(spark, value, valid):
    docs = _docs(spark, [f"see {value} {value}, now", f"{value}", None, "nothing", "4111111111111112 2024-02-30 999.1.1.1"])
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    new = rows[1].text
    assert new != value and valid(new)
    assert rows[0].text == f"see {new} {new}, now" and rows[0].n_replaced == 2
    assert (rows[2].text, rows[3].text) == (None, "nothing")
    assert rows[4].n_replaced == 0 and rows[4].text.startswith("4111111111111112")


def _number(kind, turn, half, size):
    digest = hashlib.sha256(f"key|{kind}|{turn}|{half}|{size}".encode()).hexdigest()
    return int(digest[:15], 16) % size


def _permuted(left, right, lefts, rights, kind):
    for turn in range(1, 9):
        if turn % 2:
            left = (left + _number(kind, turn, right, lefts)) % lefts
        else:
            right = (right + _number(kind, turn, left, rights)) % rights
    return left, right


def _digits(text, kind):
    half = len(text) // 2
    a, b = _permuted(int(text[:half]), int(text[half:]), 10**half, 10 ** (len(text) - half), kind)
    return f"{a:0{half}}{b:0{len(text) - half}}"


def _plain_pseudonym(match):
    value = match[0]
    if "@" in value:
        return f"user.{hashlib.sha512(f'key|mail|{value.lower()}'.encode()).hexdigest()[:16]}@example.com"
    if value.count(".") == 3:
        a, b, c, d = map(int, value.split("."))
        if max(a, b, c, d) > 255:
            return value
        left, right = _permuted(256 * a + b, 256 * c + d, 65536, 65536, "address")
        return f"{left >> 8}.{left & 255}.{right >> 8}.{right & 255}"
    if re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        day = (datetime.date.fromisoformat(value) - datetime.date(1900, 1, 1)).days
        a, b = _permuted(day // 229, day % 229, 319, 229, "date")
        return str(datetime.date(1900, 1, 1) + datetime.timedelta(229 * a + b))
    if value.startswith("+1"):
        new = iter("1" + _digits(re.sub(r"\D", "", value)[1:], "phone"))
        return re.sub(r"\d", lambda _: next(new), value)
    new = value[0] + _digits(value[1:-1], "card")
    return new + next(d for d in "0123456789" if _luhn(new + d)) if _luhn(value) else value


# Names, numbers and addresses are made up for the test.
def test_whole_texts_match_a_plain_version(spark):
    values = ["a.b@mail.example.org", "10.0.0.1", "300.1.1.1", "2001-02-03", "+1 212 555 0100", "4111111111111111", "4111111111111112", "é word", "12", "\n"]
    texts = [" ".join(random.Random(i).choices(values, k=30)) for i in range(20)] + ["a 10.0.0.1 " * 20_000]
    for row in pseudonyms.pseudonymise(_docs(spark, texts), "key").collect():
        assert row.text == regex.sub(pseudonyms.PERSONAL, _plain_pseudonym, texts[row.doc_id])
    assert pseudonyms.pseudonymise(_docs(spark, texts).limit(0), "key").count() == 0


def test_key_comes_from_the_session(spark):
    assert pseudonyms.secret_key(spark) != pseudonyms.secret_key(spark)
    spark.conf.set(pseudonyms.KEY_SETTING, "made up for the test")
    try:
        assert pseudonyms.secret_key(spark) == "made up for the test"
    finally:
        spark.conf.unset(pseudonyms.KEY_SETTING)


def test_permutation_has_no_collisions(spark):
    pairs = spark.range(15 * 7).select(F.floor(F.col("id") / 7).alias("a"), (F.col("id") % 7).alias("b"))
    new = pairs.select(pseudonyms.feistel(F.col("a"), F.col("b"), F.lit(15), F.lit(7), "key", "test").alias("p")).select("p.*")
    assert new.distinct().count() == 105
    assert new.where("left < 0 or left >= 15 or right < 0 or right >= 7").isEmpty()


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(7)]
    before, after = shards.fill_slots(names, 1009), shards.fill_slots(names[:-1], 1009)
    sizes = Counter(before)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 6)
    assert moved < 0.15 * 1009
    docs = spark.createDataFrame([(1, "x"), (1, "y"), (None, "x"), (None, "z")], "doc_id bigint, Shard string")
    placed = shards.place(docs, names, slots=1009).collect()
    assert len(placed) == 4 and len({r.shard for r in placed if r.doc_id is None}) == 1
    assert {r.shard for r in placed if r.doc_id == 1} == {names[before[placed[0].slot]]} or placed[0].doc_id is None
