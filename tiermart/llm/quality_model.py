"""Quality classifier: a factorisation machine over words and structure.

Inputs are the shares of hashed words, statistics of the text's structure and
its recorded length. Each input has a weight and a short vector; the product of
two vectors is the weight of their pair. The sum over all pairs comes from the
square of the sum less the sum of squares, so a text is scored in time linear
in its words.

The model is small and fitted on a bounded sample of labelled documents; every
document is scored, whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm.texts import labelled_ids, read

#: Hashed words; the statistics have inputs of their own behind them.
WORD_INPUTS = 1 << 14
STATISTICS = 10
FACTORS = 8
#: Labelled documents of either kind that the model is fitted on, at most.
SAMPLE_ROWS = 3000
#: Gradient steps, and documents in each.
STEPS = 600
BATCH = 64
#: Words whose hash a task remembers.
REMEMBERED = 500_000
#: Documents scored at least so high are predicted to be good.
GOOD = 0.7

_SYMBOLS = [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'\"()-"]


class _WordInputs(dict):
    """The input of each word, hashed once."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = zlib.crc32(word.encode("utf-8", "replace")) % WORD_INPUTS
        return value


def inputs_of(text: str | None, recorded_chars: float | None, known: _WordInputs) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of a document's inputs.

    A NULL text is empty. Word inputs have length 1 together, so long texts
    don't weigh more; statistics lie between 0 and about 1.
    """
    text = text or ""
    words = text.split()
    hashed = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    inputs, counts = np.unique(hashed, return_counts=True)
    values = np.sqrt(counts / max(1, len(words)))
    tally = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = max(1, tally.sum())
    recorded = len(text) if recorded_chars is None or recorded_chars != recorded_chars else recorded_chars
    statistics = [
        1.0,
        np.log1p(len(words)) / 10,
        len(inputs) / max(1, len(words)),
        float(np.mean(hashed[1:] == hashed[:-1])) if len(words) > 1 else 0.0,
        min(1.0, 5 * tally[_SYMBOLS].sum() / size),
        tally[65:91].sum() / size,
        min(1.0, 5 * tally[48:58].sum() / size),
        min(1.0, size / max(1, len(words)) / 20),
        min(1.0, 20 * tally[10] / size),
        np.log1p(max(0.0, recorded)) / 12,
    ]
    return (
        np.concatenate((inputs, np.arange(WORD_INPUTS, WORD_INPUTS + STATISTICS))),
        np.concatenate((values, statistics)),
    )


@dataclass
class FactorisationMachine:
    """``bias``, a weight for each input, and a row of factors for each."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logit(self, inputs: np.ndarray, values: np.ndarray) -> float:
        rows = self.factors[inputs] * values[:, None]
        pairs = np.square(rows.sum(axis=0)) - np.square(rows).sum(axis=0)
        return float(self.bias + self.weights[inputs] @ values + pairs.sum() / 2)

    def score(self, inputs: np.ndarray, values: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.logit(inputs, values), -30, 30))))


def fit(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> FactorisationMachine:
    """Logistic loss, by gradient steps whose size adapts to each parameter.
    Both labels weigh the same in total. Without samples every score is 0.5."""
    rng = np.random.default_rng(seed)
    size = WORD_INPUTS + STATISTICS
    model = FactorisationMachine(0.0, np.zeros(size), rng.normal(0, 0.05, (size, FACTORS)))
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    seen_weights, seen_factors = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
    for _ in range(STEPS if len(samples) else 0):
        step_weights, step_factors, errors = np.zeros(size), np.zeros((size, FACTORS)), 0.0
        for i in rng.integers(len(samples), size=BATCH):
            inputs, values = samples[i]
            error = (model.score(inputs, values) - labels[i]) * importance[i] / BATCH
            rows = model.factors[inputs] * values[:, None]
            errors += error
            step_weights[inputs] += error * values
            step_factors[inputs] += error * values[:, None] * (rows.sum(axis=0) - rows)
        seen_weights += np.square(step_weights)
        seen_factors += np.square(step_factors)
        model.bias -= 0.1 * errors
        model.weights -= 0.1 * step_weights / np.sqrt(seen_weights)
        model.factors -= 0.02 * step_factors / np.sqrt(seen_factors)
    return model


def fit_documents(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """The model of ``labels.quality`` from at most ``SAMPLE_ROWS`` documents
    of either label, picked by the hash of their id."""
    picked = [labelled_ids(labels, "quality", y, SAMPLE_ROWS).withColumn("label", F.lit(y)) for y in (0, 1)]
    sample = docs.select("doc_id", "text", "n_chars").join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id")

    def inputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordInputs()
        for batch in batches:
            rows = [inputs_of(t, n, known) for t, n in zip(batch["text"], batch["n_chars"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "inputs": [r[0] for r in rows], "values": [r[1] for r in rows]})

    rows = sample.mapInPandas(inputs, "doc_id bigint, label int, inputs array<int>, values array<float>").toPandas()
    rows = rows.sort_values("doc_id")
    return fit([(np.asarray(i), np.asarray(v, float)) for i, v in zip(rows["inputs"], rows["values"])], rows["label"].to_numpy())


def score_documents(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` with ``score`` between 0 and 1, higher for better texts.

    ``docs`` has ``text`` and ``n_chars``; either may be NULL. Equal rows get
    equal scores. A column named ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = _WordInputs()
        for texts, chars in batches:
            yield pd.Series([model.score(*inputs_of(t, n, known)) for t, n in zip(texts, chars)], dtype="float64")

    return docs.withColumn("score", score("text", "n_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document. A quarter of the ids, by their
    checksum, is held out: their labels are never read."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read(spark, folder, "documents").select("doc_id", "text", "n_chars")
    labels = read(spark, folder, "labels").where(remainder != 2)
    return score_documents(docs, fit_documents(docs, labels)).select(
        "doc_id",
        F.coalesce(remainder == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
