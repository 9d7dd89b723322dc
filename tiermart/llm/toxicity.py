"""Toxic documents, found by terms that may be misspelled.

Terms are learnt from labelled documents: the words and word stems that stand
in toxic documents and hardly in others. They form a trie. Words are read by
the trie and a Levenshtein automaton at once: a state holds the trie's nodes
that can still be reached, each with the edits spent. States are built when a
text first needs them, so most words end after a few steps.

The words around a hit decide what it weighs: a quoted or reported term counts
less than one said to a reader.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm.texts import labelled_ids, read
from tiermart.session import stored

#: Labelled documents of either kind that terms are learnt from, at most.
SAMPLE_ROWS = 4000
#: Lengths of the stems that are tried.
STEM_CHARS = range(3, 13)
#: Terms of at least so many characters may hold one or two edits.
ONE_EDIT, TWO_EDITS = 5, 10
#: Words before and after a hit that are its context.
CONTEXT = 6
#: Words that report what others say.
REPORTING = frozenset("said says called calls quote quoted word term wrote sagte nannte zitat dit appelle citation dijo llama cita".split())
#: Words that speak to a reader.
ADDRESSING = frozenset("you your youre du dich dein ihr tu te vous votre usted eres".split())
#: What a hit counts with no, one and two edits.
WEIGHTS = (2.5, 1.0, 0.8)
#: Documents scored at least so high are predicted to be toxic.
TOXIC = 0.5
#: Words whose hit a process remembers.
REMEMBERED = 500_000

_WORD = re.compile(r"[^\W_]+")
_END = "$"


def edits_allowed(term: str) -> int:
    """A stem must be longer than a word, as its ending says nothing."""
    length = len(term) - 1 if term.endswith(_END) else len(term) - 3
    return (length >= ONE_EDIT) + (length >= TWO_EDITS)


class SpellingAutomaton(dict):
    """Finds words within a few edits of a term; maps a word to the edits of
    its best hit, or None.

    ``terms`` are whole words if they end in ``$`` and stems otherwise. The
    first letter must be right. ``known`` words are correct as they are and
    never a misspelling.
    """

    def __init__(self, terms: Iterable[str], known: Iterable[str] = ()):
        self.known = frozenset(known)
        self.children: list[dict[str, int]] = [{}]
        self.whole: dict[int, int] = {}
        self.stem: dict[int, int] = {}
        self.most = [0]
        for term in terms:
            name, node, edits = term.rstrip(_END), 0, edits_allowed(term)
            for char in name:
                self.most[node] = max(self.most[node], edits)
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.most.append(0)
                node = self.children[node][char]
            self.most[node] = max(self.most[node], edits)
            (self.whole if term.endswith(_END) else self.stem)[node] = edits
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.ends: dict[frozenset, tuple[int | None, int | None]] = {}

    def _state(self, reached: Iterable[tuple[int, int]]) -> frozenset:
        """The nodes with fewest edits, and those after skipped characters."""
        best: dict[int, int] = {}
        todo = list(reached)
        while todo:
            node, edits = todo.pop()
            if edits <= self.most[node] and edits < best.get(node, 99):
                best[node] = edits
                todo += [(child, edits + 1) for child in self.children[node].values()]
        return frozenset(best.items())

    def _step(self, state: frozenset, char: str) -> frozenset:
        found = self.steps.get((state, char))
        if found is None:
            reached = []
            for node, edits in state:
                reached.append((node, edits + 1))
                reached += [(child, edits + (char != c)) for c, child in self.children[node].items()]
            found = self.steps[state, char] = self._state(reached)
            self.ends[found] = self._fewest(found, self.whole), self._fewest(found, self.stem)
        return found

    @staticmethod
    def _fewest(state: frozenset, terms: dict[int, int]) -> int | None:
        return min((edits for node, edits in state if edits <= terms.get(node, -1)), default=None)

    def __missing__(self, word: str) -> int | None:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = edits = self._read(word)
        return edits

    def _read(self, word: str) -> int | None:
        first = self.children[0].get(word[:1])
        if first is None:
            return None
        state, stems = self._state([(first, 0)]), []
        for char in word[1:]:
            state = self._step(state, char)
            if not state:
                break
            whole, stem = self.ends[state]
            if stem is not None:
                stems.append(stem)
        else:
            if len(word) > 1 and whole is not None:
                stems.append(whole)
        edits = min(stems, default=None)
        return None if edits and word in self.known else edits


def choose_terms(toxic: dict[str, int], clean: dict[str, int], share: float, words: int) -> list[str]:
    """The stems and whole words (ending in ``$``) that mark toxic documents.

    The counts say in how many toxic and clean documents words begin with a
    string, and ``share`` is the toxic part of all counts. A string qualifies
    if chance would hardly give any string of ``words`` distinct words as many
    toxic and as few clean documents. The shortest are taken, each drawn out while
    it still covers nearly the same documents.
    """
    if not 0 < share < 1:
        return []
    least = np.log(20 * words) / -np.log(share)
    pure = {s for s, n in toxic.items() if n >= least and clean.get(s, 0) <= 0.01 * n}
    longer = defaultdict(list)
    for s in pure:
        longer[s[:-1]].append(s)
    terms = set()
    for s in pure:
        if any(s[:i] in pure for i in range(1, len(s))):
            continue
        while more := [t for t in longer[s] if toxic[t] >= 0.9 * toxic[s]]:
            s = max(more, key=lambda t: (toxic[t], t))
        terms.add(s)
    return sorted(terms)


@dataclass
class Lexicon:
    """Terms, and words that only look like them."""

    terms: list[str]
    known: list[str]


def _words_in_context(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's distinct words, with a hash of the words around the
    first place of each."""
    for batch in batches:
        rows = []
        for label, text in zip(batch["label"], batch["text"]):
            words = _WORD.findall(text.lower())
            around = zip(reversed(words), reversed(["", *words[:-1]]), reversed([*words[1:], ""]))
            rows += [(w, zlib.crc32(c.encode()), label) for w, c in {w: f"{a} {b}" for w, a, b in around}.items()]
        yield pd.DataFrame(rows, columns=["word", "context", "label"])


def fit(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """The lexicon of ``labels.toxic`` from at most ``SAMPLE_ROWS`` documents
    of either label.

    A word counts once for all documents that have it between the same words,
    so passages copied from document to document don't make terms.
    """
    picked = [labelled_ids(labels, "toxic", y, SAMPLE_ROWS).withColumn("label", F.lit(y)) for y in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id").where(F.col("text").isNotNull())
    places = sample.select("text", "label").mapInPandas(_words_in_context, "word string, context bigint, label int")
    once = places.groupBy("word", "context").agg(F.min("label").alias("label"))
    words = stored(once.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")), "words")

    lengths = F.sequence(F.lit(STEM_CHARS[0]), F.least(F.length("word"), F.lit(STEM_CHARS[-1])))
    stems = F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))
    strings = words.where(F.length("word") >= STEM_CHARS[0]).select(
        F.explode(F.concat(stems, F.array(F.concat("word", F.lit(_END))))).alias("string"), "toxic", "clean"
    )
    counts = strings.groupBy("string").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    often = counts.where((F.col("toxic") >= 3) & (F.col("clean") <= 0.01 * F.col("toxic"))).toPandas()
    total = words.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    share = total[0] / (total[0] + total[1]) if total[0] else 0.0
    terms = choose_terms(*(dict(zip(often["string"], often[c])) for c in ("toxic", "clean")), share, total[2])

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = SpellingAutomaton(terms)
        for batch in batches:
            yield batch[[bool(automaton[w]) for w in batch["word"]]]

    known = words.where("clean > 0").select("word").mapInPandas(alike, "word string").toPandas()
    return Lexicon(terms, sorted(known["word"]))


def hit_weight(words: list[str], at: int, text: str, begin: int, end: int) -> float:
    """What a hit counts in its context."""
    near = words[max(0, at - CONTEXT) : at] + words[at + 1 : at + 1 + CONTEXT]
    before, after = text[max(0, begin - 40) : begin], text[end : end + 40]
    quoted = any(before.count(a) % 2 if a == b else before.rfind(a) > before.rfind(b) for a, b in ('""', "“”", "«»", "„“") if a in before and b in after)
    weight = 0.2 if quoted else 1.0
    if not REPORTING.isdisjoint(near):
        weight *= 0.5
    elif not quoted and not ADDRESSING.isdisjoint(near):
        weight *= 1.5
    return weight


def toxicity(text: str | None, automaton: SpellingAutomaton) -> float:
    """Between 0 and 1: one less the chance that no hit is meant."""
    text = (text or "").lower()
    words = _WORD.findall(text)
    hits = {i: edits for i, edits in enumerate(map(automaton.__getitem__, words)) if edits is not None}
    total = 0.0
    if hits:
        for i, match in enumerate(_WORD.finditer(text)):
            if i in hits:
                total += WEIGHTS[hits[i]] * hit_weight(words, i, text, *match.span())
    return float(1 - np.exp(-total))


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``score`` between 0 and 1, higher for toxic texts.

    A NULL or empty text scores 0. Equal texts get equal scores. A column named
    ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = SpellingAutomaton(lexicon.terms, lexicon.known)
        for texts in batches:
            yield pd.Series([toxicity(t, automaton) for t in texts], dtype="float64")

    return docs.withColumn("score", score("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document. A fifth of the ids, by their checksum,
    is held out: their labels are never read."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(remainder != 0)
    return score_documents(docs, fit(docs, labels)).select(
        "doc_id",
        F.coalesce(remainder == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )
