"""Text quality by logistic regression over hashed word n-grams.

Words, runs of punctuation and their neighbouring pairs are hashed to a fixed
number of weights. The weights are learnt one document at a time by
follow-the-regularised-leader updates, which leave rare features at zero, and a
text is scored by a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendforge.llm.text import Memo, mix

_TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Longest distance at which a word's return is a feature; text stuck in a loop has many.
RETURN_GAP = 8
_hash = Memo(lambda token: crc32(token.encode("utf-8", "replace")))


def features(text: str | None, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's hashed tokens and token pairs, of length 1 in all.

    The first index is a constant feature, which is all that an empty text has.
    """
    tokens = _TOKEN.findall(text or "")
    single = np.fromiter(map(_hash.__getitem__, tokens), np.uint64, len(tokens))
    pairs = (single[:-1] << np.uint64(32)) + single[1:]
    # n-grams that end with the word they began with, one feature per length.
    returns = [
        np.full(int((single[gap:] == single[:-gap]).sum()), gap, np.uint64)
        for gap in range(1, RETURN_GAP + 1)
    ]
    hashed = mix(np.concatenate([single, pairs, *returns])) % np.uint64(buckets - 1) + np.uint64(1)
    index, count = np.unique(hashed.astype(np.int64), return_counts=True)
    value = np.log1p(count)
    value /= np.linalg.norm(value) or 1.0
    return np.concatenate([[0], index]), np.concatenate([[1.0], value])


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def train_weights(
    texts: list[str | None],
    labels: list[int],
    buckets: int,
    epochs: int = 4,
    rate: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
) -> np.ndarray:
    """Weights after ``epochs`` passes of follow-the-regularised-leader updates.

    Both labels weigh the same in all, however rare one of them is.
    """
    rows = [features(text, buckets) for text in texts]
    share = np.bincount(labels, minlength=2) / max(1, len(labels))
    importance = [0.5 / part if part else 0.0 for part in share]
    z, n = np.zeros(buckets), np.zeros(buckets)

    def weights(index: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[index]) * l1 - z[index]
        return np.where(np.abs(z[index]) > l1, pull / (1.0 / rate * (1 + np.sqrt(n[index])) + l2), 0.0)

    for _ in range(epochs):
        for (index, value), label in zip(rows, labels):
            current = weights(index)
            gradient = (_sigmoid(current @ value) - label) * importance[label] * value
            sigma = (np.sqrt(n[index] + gradient**2) - np.sqrt(n[index])) / rate
            z[index] += gradient - sigma * current
            n[index] += gradient**2
    return weights(slice(None))


def train_quality_model(
    labelled: DataFrame, buckets: int = 1 << 18, parts: int = 4
) -> np.ndarray:
    """Weights learnt from ``text`` and ``quality`` (0 or 1) of a bounded number of rows.

    The rows are dealt to ``parts`` learners that run in parallel; their weights
    are averaged. Rows without a label are left out; without any rows every
    weight is 0 and every score 0.5.
    """

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("deal")
        learnt = train_weights(list(group["text"]), list(group["quality"]), buckets)
        used = np.flatnonzero(learnt)
        return pd.DataFrame({"feature": used, "weight": learnt[used]})

    rows = labelled.where(F.col("quality").isin(0, 1)).select(
        "text", F.col("quality").cast("int").alias("quality"), F.xxhash64("text").alias("deal")
    )
    learnt = (
        rows.groupBy(F.pmod("deal", F.lit(parts)).alias("part"))
        .applyInPandas(learn, "feature int, weight double")
        .groupBy("feature")
        .agg((F.sum("weight") / parts).alias("weight"))
        .toPandas()
    )
    weights = np.zeros(buckets)
    weights[learnt["feature"]] = learnt["weight"]
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 8000) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled documents, drawn by a hash of their id."""
    drawn = (
        labels.where(F.col("quality").isNotNull())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(rows)
    )
    # No larger than ``rows``, so every task can hold it.
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def quality_score(spark: SparkSession, weights: np.ndarray) -> Callable[[Column], Column]:
    """A function of a text column that gives its score from 0 to 1."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = (features(text, len(shared.value)) for text in texts)
        scores = [_sigmoid(shared.value[index] @ value) for index, value in found]
        _hash.trim()
        return pd.Series(scores, dtype="float64")

    return score


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The quality of every text, null and empty ones too.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns one row per
    row: ``doc_id, score, predicted``; a score of 0.5 or more predicts 1.
    """
    score = quality_score(docs.sparkSession, weights)
    scored = docs.select("doc_id", score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
