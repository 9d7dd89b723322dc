"""Packs documents into training sequences of a fixed number of tokens.

Documents are cut only if they are longer than a sequence. How the pieces share
sequences is decided on the histogram of their lengths, which is small however
many documents there are:

* A linear program asks how often to use each filling of a sequence so that all
  pieces are placed. Multiplicative weights solve it: lengths that are placed get
  cheaper, and a knapsack by dynamic programming finds the most valuable fillings
  at the current prices.
* The numbers of uses are rounded down, and the few pieces that are left go where
  they fit best.

Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import bisect
import gc
import os
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tiermart.operators.ranks import numbered
from tiermart.llm.texts import read

TOKENIZER_FILE = "word_bpe_49k.json"
#: Tokens of a sequence.
CAPACITY = 2048
#: Stands after every document.
END_ID = 0
#: Times that prices are set anew, and the part of the open pieces that a filling
#: may take each time.
PRICINGS = 24
STEP = 0.3
#: How fast the price of a length falls as its pieces are placed.
DISCOUNT = 0.5
#: Fillings worth less than this part of the best are passed over.
WORTH = 0.95
#: Strings whose ids a process remembers, and texts that are encoded at a time.
REMEMBERED, TEXTS = 1_000_000, 500
#: Marks that often follow a word.
MARKS = b".,;:!?"


def tokenizer_file() -> str:
    """The tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _encoded(tokenizer: Tokenizer, words: Collection[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Each word with its ids; all are encoded in one go and told apart by place."""
    strings = [w.decode("utf-8", "replace") for w in words]
    encoded = tokenizer.encode(" ".join(strings), add_special_tokens=False)
    ids = np.array(encoded.ids, "<u4").tobytes()
    begins = np.cumsum([0, *(len(s) + 1 for s in strings)])
    cuts = (4 * np.searchsorted([begin for begin, _ in encoded.offsets], begins)).tolist()
    return ((w, ids[a:b]) for w, a, b in zip(words, cuts, cuts[1:]))


def _encoded_letters(tokenizer: Tokenizer, words: Collection[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """The same for words of plain letters. A full stop behind each tells them apart,
    so the tokenizer need not find out where in the string each token stands."""
    [stop] = tokenizer.encode(".", add_special_tokens=False).ids
    [encoded] = tokenizer.encode_batch_fast([b"".join([w + b" . " for w in words]).decode()], add_special_tokens=False)
    ids = np.array(encoded.ids, "<u4")
    ends = 4 * np.flatnonzero(ids == stop)
    data = ids.tobytes()
    return ((w, data[a:b]) for w, a, b in zip(words, [0, *(ends + 4).tolist()], ends.tolist()))


class _Ids(dict):
    """The ids of strings without white space, as little-endian numbers.

    Most strings are a word of plain letters with a mark behind it. The tokenizer
    splits them there and ignores case, so the letters are remembered alone too and
    take the short way through it.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.by_letters = Tokenizer(self.tokenizer.model)
        self.by_letters.pre_tokenizer = WhitespaceSplit()
        self.letters: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        # Subtracting the keys would go through all that is remembered.
        new: Collection[bytes] = [w for w in words if w not in self]
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            self.letters.clear()
            new = words
        parts, others = [], []
        for word in new:
            core = word.rstrip(MARKS)
            if core.isalpha():
                parts.append((word, core.lower(), word[len(core) :]))
            else:
                others.append(word)
        self.letters.update(_encoded_letters(self.by_letters, {core for _, core, _ in parts if core not in self.letters}))
        marks = dict(_encoded(self.tokenizer, {mark for *_, mark in parts}))
        self.update([(word, self.letters[core] + marks[mark]) for word, core, mark in parts])
        self.update(_encoded(self.tokenizer, others))


@lru_cache(1)
def _ids(tokenizer: str) -> _Ids:
    """Kept for the next task of the same process."""
    return _Ids(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (4 bytes each,
    little-endian) of every document, cut after every ``capacity`` ids.

    ``tokenizer`` is the content of a tokenizer file that ignores case and splits
    texts at white space and between letters and marks, so each string between white
    space is encoded once and remembered.
    A NULL or empty text is its end id alone. Repeated rows are documents of their
    own; all other columns are left out.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = _ids(tokenizer), np.array([END_ID], "<u4").tobytes()
        for batch in (whole.slice(at, TEXTS) for whole in batches for at in range(0, len(whole), TEXTS)):
            rows: list[tuple] = []
            texts = [(text or "").encode().split() for text in batch["text"].to_pylist()]
            known.learn(set().union(*texts))
            for doc_id, words in zip(batch["doc_id"].to_pylist(), texts):
                ids = b"".join(map(known.__getitem__, words)) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def without_collection(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Nothing in ``cut`` refers to itself, so a search for such garbage among its
        many small objects would only cost time."""
        gc.disable()
        try:
            yield from cut(batches)
        finally:
            gc.enable()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        without_collection, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def _best_values(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every room, the highest price that pieces in it can have together, and
    the length of one of them (0: leave a token free). ``prices[l]`` is the price
    of length ``l``."""
    capacity = len(prices) - 1
    values, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = prices[: room + 1] + values[room::-1]
        first[room] = length = options.argmax()
        values[room] = options[length] if length else values[room - 1]
    return values, first


def solve_program(counts: np.ndarray) -> dict[tuple[int, ...], int]:
    """How often to use which filling (its lengths), rounded down. Of length ``l``
    no more than ``counts[l]`` pieces are placed."""
    capacity = len(counts) - 1
    length, noise = np.arange(capacity + 1), np.random.default_rng(7)
    left, uses = counts.astype(float), defaultdict(float)
    for _ in range(PRICINGS):
        placed = 1 - left / np.maximum(counts, 1)
        # Short pieces are worth less for their size, as they fit anywhere later.
        # The noise makes equally good fillings take turns.
        worth = (length / capacity) ** 1.1 * (1 + 0.01 * noise.random(capacity + 1))
        prices = np.where(left >= 1, worth * np.exp(-DISCOUNT * placed), -1.0)
        prices[0] = 0.0
        values, first = _best_values(prices)
        for longest in np.flatnonzero(left >= 1)[::-1]:
            room = capacity - longest
            if prices[longest] + values[room] < WORTH * values[capacity]:
                continue
            filling = [int(longest)]
            while room:
                if first[room]:
                    filling.append(int(first[room]))
                room -= first[room] or 1
            members, times = np.unique(filling, return_counts=True)
            use = STEP * (left[members] / times).min()
            left[members] -= use * times
            uses[tuple(sorted(filling, reverse=True))] += use
    return {filling: int(use) for filling, use in uses.items() if use >= 1}


def fill_up(counts: np.ndarray, uses: dict[tuple[int, ...], int]) -> list[tuple[tuple[int, ...], int]]:
    """All fillings and their numbers of uses once the pieces that ``uses`` leaves
    over are placed too: the longest first, each where the least room remains.
    Sequences of one filling are handled together, so any number of pieces is
    placed in a few steps a length."""
    capacity, left = len(counts) - 1, counts.copy()
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for filling, use in uses.items():
        np.subtract.at(left, list(filling), use)
        rooms[capacity - sum(filling)].append((filling, use))
    known = sorted(rooms)
    for length in np.flatnonzero(left)[::-1].tolist():
        open_ = int(left[length])
        while open_:
            at = bisect.bisect_left(known, length)
            room = known[at] if at < len(known) else capacity
            filling, use = rooms[room].pop() if at < len(known) else ((), open_)
            each = min(room // length, open_)
            taken = min(use, open_ // each)
            if filling and taken < use:
                rooms[room].append((filling, use - taken))
            elif at < len(known) and not rooms[room]:
                known.pop(at)
            rest = room - each * length
            if rest not in known:
                bisect.insort(known, rest)
            rooms[rest].append((filling + (length,) * each, taken))
            open_ -= taken * each
    return [group for groups in rooms.values() for group in groups]


@dataclass
class Places:
    """Where the pieces of each length go. Pieces ``begin`` and following of a
    length share sequences from ``sequence`` on, ``times`` in each."""

    key: np.ndarray
    begin: np.ndarray
    sequence: np.ndarray
    times: np.ndarray
    offset: np.ndarray

    #: A key is a length and the first piece's number.
    SHIFT = 48

    @classmethod
    def plan(cls, counts: np.ndarray) -> Places:
        rows, seen, sequence = [], np.zeros(len(counts), np.int64), 0
        for filling, use in fill_up(counts, solve_program(counts)):
            offset = 0
            for length, times in zip(*np.unique(filling, return_counts=True)):
                rows.append((length << cls.SHIFT | seen[length], seen[length], sequence, times, offset))
                seen[length] += use * times
                offset += length * times
            sequence += use
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        return cls(*table.T)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence of each piece and its offset there."""
        at = np.searchsorted(self.key, length << self.SHIFT | number, "right") - 1
        sequence, turn = np.divmod(number - self.begin[at], self.times[at])
        return self.sequence[at] + sequence, self.offset[at] + turn * length


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no two overlap, none is
    divided, and each sequence is filled from 0 without gaps.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); pass no
    long columns, as rows are sorted by length. Repeated rows get places of their
    own. Columns named like a result, ``position`` or ``size`` are replaced.
    """
    taken = {"sequence_id", "offset", "position", "size"}
    rows = pieces.select(*[c for c in pieces.columns if c.lower() not in taken])
    placed = numbered(rows, "length", ["doc_id", "piece"], "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, size in placed.groupBy("length").agg(F.count("*")).collect():
        counts[length] = size
    places = Places.plan(counts)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(np.int64), number.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return placed.withColumn("__place", place("length", "position")).select(*rows.columns, "__place.*")


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every document with its place and the checksum of its ids."""
    with open(tokenizer_path or tokenizer_file(), encoding="utf-8") as f:
        pieces = token_pieces(read(spark, folder, "documents"), f.read())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
