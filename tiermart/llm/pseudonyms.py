"""Format-preserving pseudonyms for personal data inside texts.

Card numbers, phone numbers, network addresses and dates are validated and
then permuted by a keyed Feistel network over the values their format allows:
the pseudonym is again a valid value of the same format, no two values share
one, and equal values get equal pseudonyms in every document, so records stay
linked. Strings without a countable format (mail addresses and secrets) get a
keyed digest written in their own alphabet and length.

Everything is a Spark expression on the row that holds the text.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm.texts import read, whole_text

ROUNDS = 8
KEY_SETTING = "spark.tiermart.pseudonymKey"
#: Dates from FIRST_DAY on are permuted among DAYS = DAY_ROWS * DAY_COLUMNS
#: days: the years 1900 to 2099.
FIRST_DAY = "1900-01-01"
DAY_ROWS, DAY_COLUMNS = 319, 229
#: Times that a day is permuted again at most; chance needs fewer.
WALK = 60

MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
#: What stands before a password; it stays readable.
NAMED = r"(?i:password|passwd|pwd)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
SECRET = (
    r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
    rf"|{NAMED}[^\s\"']*[^\s\"',;.)]"
    r"|(?<![A-Za-z0-9])[0-9A-Fa-f]{32,}+(?![A-Za-z0-9])"
)
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
#: 1984-03-12, 12.3.1984, 03/12/1984 (month first) and 25/12/1984.
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d./])(?:\d{1,2}\.\d{1,2}\.|\d{1,2}/\d{1,2}/)\d{4}(?![\d/])"
#: With a country code in groups of digits that are common there, then as written
#: inside the United States, France and Germany.
PHONE = (
    r"(?<!\d)\+(?:\d{1,2} ?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|\d{1,3} \d{3} \d{3} \d{3}|\d{2} \d(?: \d{2}){4}"
    r"|\d{1,3} \d{2,4} \d{3,4} \d{3,4}|\d{1,3}[ -]\(?\d{2,5}\)?[ /-]\d{4,9})(?!\d)"
    r"|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d.-])\d{3}(?:-\d{3}-|\.\d{3}\.)\d{4}(?![\d-])"
    r"|(?<![\d.,])0(?:\d(?:[ .]\d{2}){4}|\d{2,4}[ /-]\d{5,8})(?!\d)"
)
CARD = r"(?<!\d)(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
#: The first alternative that fits at a place wins.
PERSONAL = "|".join((MAIL, SECRET, ADDRESS, DATE, PHONE, CARD))


def _mix(key: str, kind: str, turn: Column, half: Column, size: Column) -> Column:
    """A keyed pseudorandom number below ``size``."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn, half, size), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), size)


def feistel(left: Column, right: Column, lefts: Column, rights: Column, key: str, kind: str) -> Column:
    """The pair (left, right) under a keyed permutation of all pairs with
    ``left < lefts`` and ``right < rights``, as a struct of the same names."""
    start = F.struct(left.cast("bigint").alias("left"), right.cast("bigint").alias("right"))
    lefts, rights = lefts.cast("bigint"), rights.cast("bigint")

    def turn(pair: Column, i: Column) -> Column:
        a, b = pair["left"], pair["right"]
        odd = F.struct(F.pmod(a + _mix(key, kind, i, b, lefts), lefts).alias("left"), b.alias("right"))
        even = F.struct(a.alias("left"), F.pmod(b + _mix(key, kind, i, a, rights), rights).alias("right"))
        return F.when(i % 2 == 1, odd).otherwise(even)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of 2 to 36 digits under a permutation of all strings as long."""
    length = F.length(digits)
    half = F.floor(length / 2).cast("int")
    pair = feistel(
        digits.substr(F.lit(1), half), digits.substr(half + 1, length),
        F.pow(F.lit(10), half), F.pow(F.lit(10), length - half), key, kind,
    )
    return F.transform(
        F.array(pair), lambda p: F.concat(F.lpad(p["left"].cast("string"), half, "0"), F.lpad(p["right"].cast("string"), length - half, "0"))
    )[0]


def _in_place_of_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, its punctuation kept."""
    gaps = F.split(value, r"\d", -1)
    return F.array_join(F.zip_with(gaps, F.split(digits, ""), lambda gap, d: F.concat(gap, F.coalesce(d, F.lit("")))), "")


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number without its last digit."""
    return F.aggregate(
        F.transform(
            F.reverse(F.split(digits, "")),
            lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(F.floor(d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10),
        ),
        F.lit(0),
        lambda total, d: total + d,
    )


def _check_digit(body: Column) -> Column:
    return F.pmod(10 - F.pmod(_luhn_sum(body), F.lit(10)), F.lit(10)).cast("string")


def _card(value: Column, key: str) -> Column:
    """Keeps the first digit, which names the network, and stays valid. A
    number that fails its check digit is no card and stays as it is."""
    digits = F.regexp_replace(value, r"\D", "")
    body = digits.substr(F.lit(1), F.length(digits) - 1)
    new = F.concat(F.substring(body, 1, 1), _permuted_digits(body.substr(F.lit(2), F.length(body)), key, "card"))
    valid = F.substring(digits, -1, 1) == _check_digit(body)
    return F.when(valid, _in_place_of_digits(value, F.concat(new, _check_digit(new)))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Keeps the country code, or the zero before an area code; permutes the other
    digits."""
    digits = F.regexp_replace(value, r"\D", "")
    apart = F.length(F.regexp_extract(value, r"^\+(\d{1,3})[ (.-]", 1))
    kept = (
        F.when(apart > 0, apart).when(value.startswith("+"), F.length(digits) - 10).when(value.startswith("0"), 1).otherwise(0)
    )
    new = _permuted_digits(digits.substr(kept + 1, F.length(digits)), key, "phone")
    return _in_place_of_digits(value, F.concat(digits.substr(F.lit(1), kept), new))


def _address(value: Column, key: str) -> Column:
    """Permutes all four-part addresses; one with a part over 255 stays."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    pair = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key, "address")
    halves = F.transform(F.array(pair), lambda p: F.array(p["left"], p["right"]))[0]
    new = F.array_join(F.transform(halves, lambda h: F.concat_ws(".", F.floor(h / 256), h % 256)), ".")
    return F.when(F.forall(parts, lambda p: p <= 255), new).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Permutes the calendar days of two centuries, written like ``value``; other
    strings stay."""
    first = F.lit(FIRST_DAY).cast("date")

    def other_day(day: Column) -> Column:
        pair = feistel(F.floor(day / DAY_COLUMNS), day % DAY_COLUMNS, F.lit(DAY_ROWS), F.lit(DAY_COLUMNS), key, "date")
        return F.transform(F.array(pair), lambda p: (p["left"] * DAY_COLUMNS + p["right"]).cast("int"))[0]

    def late_in_month(day: Column) -> Column:
        return F.dayofmonth(F.date_add(first, day)) > 12

    def days(pattern: str) -> Column:
        day = F.datediff(F.try_to_date(value, pattern), first)
        return F.when(day.between(0, DAY_ROWS * DAY_COLUMNS - 1), day)

    # A day above 12 before the month must stay above 12, or the new date would be
    # read as month first: the permutation is repeated until it is.
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK)),
        F.lit(None).cast("int"),
        lambda day, _: F.when(late_in_month(day), day).otherwise(other_day(F.coalesce(day, days("d/M/yyyy")))),
    )
    iso, dotted, month_first = (days(p) for p in ("yyyy-MM-dd", "d.M.yyyy", "M/d/yyyy"))
    day = F.coalesce(iso, dotted, month_first)
    new = F.date_add(first, F.when(day.isNotNull(), other_day(day)).when(days("d/M/yyyy").isNotNull(), walked))

    def written(date: Column) -> Column:
        short = F.when(value.contains("."), "d.M.yyyy").when(month_first.isNotNull(), "M/d/yyyy").otherwise("d/M/yyyy")
        pattern = F.when(F.length(value) == 10, F.replace(F.replace(short, F.lit("d"), F.lit("dd")), F.lit("M"), F.lit("MM"))).otherwise(short)
        return F.when(value.contains("-"), date.cast("string")).otherwise(F.call_function("date_format", date, pattern))

    return F.coalesce(F.transform(F.array(new), written)[0], value)


def _digest(value: Column, key: str, kind: str, length: Column | int = 128) -> Column:
    """``length`` hexadecimal digits, however many."""
    length = F.lit(length) if isinstance(length, int) else length
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(length / 128)),
        lambda i: F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), F.when(i > 0, i), value), 512),
    )
    return F.array_join(blocks, "").substr(F.lit(1), length)


def _mail(value: Column, key: str) -> Column:
    return F.concat(F.lit("user."), F.substring(_digest(F.lower(value), key, "mail"), 1, 16), F.lit("@example.com"))


def _secret(value: Column, key: str) -> Column:
    name = F.regexp_extract(value, f"^{NAMED}", 0)
    secret = value.substr(F.length(name) + 1, F.length(value))
    digest = _digest(secret, key, "secret", F.length(secret))
    digest = F.when(secret.rlike("^[0-9A-F]*[A-F][0-9A-F]*$"), F.upper(digest)).otherwise(digest)
    own = F.when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), F.upper(F.substring(digest, 5, 16)))).otherwise(digest)
    return F.concat(name, own)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one string that ``PERSONAL`` found."""

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (
        F.when(value.rlike(f"^{NAMED}"), _secret(value, key))
        .when(value.contains("@"), _mail(value, key))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(PHONE), _phone(value, key))
        .when(whole(CARD), _card(value, key))
        .otherwise(_secret(value, key))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``.

    A NULL text stays NULL with ``n_replaced`` 0. Repeated rows and equal
    values get equal pseudonyms. All other columns stay; a column named
    ``n_replaced`` is replaced.
    """
    text = whole_text()
    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    pairs = F.transform("__found", lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    between = F.split(text, PERSONAL, -1)
    rebuilt = F.array_join(
        F.zip_with(between, "__pairs", lambda gap, p: F.concat(gap, F.coalesce(p["new"], F.lit("")))), ""
    )
    return (
        docs.withColumn("__found", found)
        .withColumn("__pairs", pairs)
        .withColumn("text", F.when(F.size("__pairs") > 0, rebuilt).otherwise(F.col("text")))
        .withColumn("n_replaced", F.size(F.filter("__pairs", lambda p: p["old"] != p["new"])))
        .drop("__found", "__pairs")
    )


def secret_key(spark: SparkSession) -> str:
    """The key in the session's setting ``KEY_SETTING``. Without one, a new random key
    is drawn: equal values then stay linked within one run, but not between runs, and
    nobody can turn the pseudonyms back."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "documents") -> DataFrame:
    """Every document with its personal data replaced.

    Pass a secret ``key`` to publish the result: whoever knows the key can
    link pseudonyms to values.
    """
    return pseudonymise(read(spark, folder, "documents").select("doc_id", "text"), key)
