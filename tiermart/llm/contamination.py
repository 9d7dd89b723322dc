"""Documents that contain a benchmark item, also with some changes.

An item may differ from a passage by a number of single-character edits, its
budget. It is cut into one piece more than that, so at least one piece stands
unchanged in every passage within the budget. One automaton finds all pieces
in one pass over a text; only around such hits is the edit distance computed,
with one machine-word step a character.

Items and documents are compared as words in lower case joined by one space.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm.texts import read

#: Edits allowed for each character of an item.
EDIT_RATE = 0.08
#: Shorter items count only word for word, from word to word.
MIN_CHARS = 24
#: Items of fewer words are common speech; they count only as a whole text.
MIN_WORDS = 3
#: Characters of items that one pass searches for.
BLOCK_CHARS = 5_000_000

_WORD = re.compile(r"\w+")


def plain(text: str | None) -> str:
    """The words of a text. Spaces and line ends mark the ends of words and text."""
    return f"\n {' '.join(_WORD.findall((text or '').lower()))} \n"


def plain_item(text: str) -> str:
    """The part of a ``plain`` text that an item must be found as."""
    words = _WORD.findall(text.lower())
    item = " ".join(words)
    if len(item) >= MIN_CHARS:
        return item
    if not words:
        return ""
    return f" {item} " if len(words) >= MIN_WORDS else f"\n {item} \n"


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """The item cut into ``budget + 1`` pieces, with their places."""
    cuts = [i * len(item) // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance from the item to any part of the text, and the
    place where the first such part ends. Myers' algorithm: a column of the
    distance table is two bit vectors, of steps up and steps down."""
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        places[char] |= 1 << i
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = every, 0, len(item)
    best = distance, 0
    for end, char in enumerate(text, 1):
        equal = places.get(char, 0)
        level = ((equal & up) + up ^ up | equal | down) & every
        right_up, right_down = down | ~(level | up) & every, up & level
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & every, right_down << 1 & every
        diagonal = equal | down
        up, down = right_down | ~(diagonal | right_up) & every, right_up & diagonal
        if distance < best[0]:
            best = distance, end
    return best


class ItemFinder:
    """Finds items, as ``plain_item`` writes them, in ``plain`` texts."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self.items = [(i, text, int(len(text) * edit_rate) if text[0] not in " \n" else 0) for i, text in items]
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text, budget) in enumerate(self.items):
            for at, piece in pieces(text, budget):
                places[piece].append((n, at))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, str]]:
        """(item id, distance, passage) of the best match of each item that occurs
        within its budget."""
        starts: dict[int, set[int]] = defaultdict(set)
        for end, (length, where) in self.automaton.iter(text) if self.items else ():
            for n, at in where:
                starts[n].add(end + 1 - length - at)
        for n, begun in starts.items():
            item_id, item, budget = self.items[n]
            best, window = None, None
            for start in [*sorted(begun), None]:
                # Hits whose windows touch are compared in one go.
                if window and (start is None or start - budget > window[1]):
                    distance, end = best_match(item, text[window[0] : window[1]])
                    if distance <= budget and (best is None or distance < best[0]):
                        best = distance, window[0] + end
                    window = None
                if start is not None:
                    window = (window[0] if window else max(0, start - budget)), start + len(item) + budget
            if best:
                distance, end = best
                yield item_id, distance, text[max(0, end - len(item)) : end].strip()


def find_items(docs: DataFrame, items: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """``doc_id``, ``item_id``, ``distance`` and ``passage`` (the matched words)
    for every document and every item that occurs in it.

    ``items`` has ``item_id`` and ``text``. It is read in blocks of about
    ``BLOCK_CHARS`` characters and each block is searched for in one pass over
    ``docs``, so its size is free. Items shorter than ``MIN_CHARS`` must stand there
    word for word, those of one or two words as the whole text. Texts without words
    match nothing. Repeated documents are reported once each; of repeated item ids
    every text counts.
    """

    def search(block: list[tuple[int, str]]) -> DataFrame:
        def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = ItemFinder(block, edit_rate)
            for batch in batches:
                rows = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"], batch["text"]) for hit in finder.find(plain(text))]
                out = pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "passage"])
                yield out.astype({"doc_id": "Int64"})

        return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
            found, "doc_id bigint, item_id bigint, distance int, passage string"
        )

    return reduce(DataFrame.unionAll, map(search, _blocks(items)))


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The distinct items in blocks of about ``BLOCK_CHARS`` characters; at least one
    block, which may be empty."""
    items = items.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        yield [(r["item_id"], text) for r in rows if (text := plain_item(r["text"]))]


def without_items(docs: DataFrame, items: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The rows of ``docs`` that contain no item, in one pass for each block of items.
    Repeated rows and rows without id are judged by their texts too."""
    text_at = docs.columns.index("text")
    for block in _blocks(items):

        def clean(batches: Iterator[pa.RecordBatch], block: list[tuple[int, str]] = block) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(block, edit_rate)
            for batch in batches:
                yield batch.filter(pa.array([next(finder.find(plain(t.as_py())), None) is None for t in batch.column(text_at)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
