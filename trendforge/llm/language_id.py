"""Language identification by error-correcting output codes.

Every language has a codeword of bits. One binary classifier over character
n-grams predicts each bit; the languages whose bit is set stand against the
others. A text gets the language whose codeword is nearest, where every bit's
loss counts by how well its classifier keeps the languages apart.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendforge.llm.text import mix

UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Characters looked at together; bounds the memory that a very long text takes.
_BLOCK = 1 << 20


def gram_counts(text: str, buckets: int) -> np.ndarray:
    """How often the hashed runs of one to three letters occur in ``text``."""
    counts = np.zeros(buckets)
    letters = f" {_NOT_LETTERS.sub(' ', text.lower()).strip()} "
    for at in range(0, len(letters), _BLOCK):
        codes = np.frombuffer(letters[at : at + _BLOCK].encode("utf-32-le", "replace"), np.uint32)
        grams = codes.astype(np.uint64)
        for size in range(1, 4):
            counts += np.bincount((mix(grams) % np.uint64(buckets)).astype(np.int64), minlength=buckets)
            if size == 3 or len(grams) < 2:
                break
            grams = (grams[:-1] << np.uint64(21)) + codes[size:]
    return counts


def codewords(languages: int, most_bits: int = 63) -> np.ndarray:
    """A row of +1 and -1 per language; every column splits them in another way.

    Few languages get every possible split, many get ``most_bits`` splits that keep
    all codewords far apart.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if 2 ** (languages - 1) - 1 <= most_bits:
        splits = np.arange(1, 2 ** (languages - 1))
        bits = (splits[None, :] >> np.arange(languages)[:, None]) & 1
        return bits * 2.0 - 1
    drawn = np.random.default_rng(0).integers(0, 2, (languages, 64 * most_bits)) * 2.0 - 1
    mixed = np.unique(drawn[:, np.abs(drawn.sum(axis=0)) < languages], axis=1)
    chosen, apart = [], np.zeros((languages, languages))
    for _ in range(most_bits):
        # The split that parts most of the pairs that few splits before have parted.
        need = np.exp(-apart)
        gain = (need.sum() - np.einsum("ib,ij,jb->b", mixed, need, mixed)) / 2
        gain[chosen] = -np.inf
        best = int(gain.argmax())
        chosen.append(best)
        apart += mixed[:, best, None] != mixed[:, best]
    return mixed[:, chosen]


@dataclass
class LanguageModel:
    """Codewords of the languages and, per bit, n-gram weights and typical margin."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    margins: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether another one is about as near."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        counts = gram_counts(text, len(self.weights))
        margin = counts @ self.weights / counts.sum()
        losses = np.log1p(np.exp(-4 * self.codes * (margin / self.margins)))
        distance = losses @ (self.margins / self.margins.sum())
        nearness = np.exp(-4 * (distance - distance.min()))
        share = nearness / nearness.sum()
        best = int(share.argmax())
        return self.languages[best], float(share[best]), bool(share[best] < 0.5)


def train_language_model(labelled: DataFrame, buckets: int = 1 << 13) -> LanguageModel:
    """Learn from every row of ``text`` and ``lang``; rows with a null in either are left out.

    Tasks count n-grams per language, Spark adds the counts up, and the driver
    receives one number per language and n-gram bucket.
    """

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = defaultdict(lambda: np.zeros(buckets))
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts = gram_counts(text, buckets)
                totals[lang] += counts / counts.sum()
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": used, "share": total[used]})

    rows = (
        labelled.select("text", "lang")
        .where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .mapInPandas(per_task, "lang string, gram int, share double")
        .groupBy("lang", "gram")
        .agg(F.sum("share").alias("share"))
        .toPandas()
    )
    table = rows.pivot(index="lang", columns="gram", values="share").fillna(0.0).sort_index()
    table = table.reindex(columns=range(buckets), fill_value=0.0)
    codes = codewords(len(table))
    # Smoothed share of every n-gram in a language.
    shares = table.to_numpy() + 1e-4
    shares = shares / shares.sum(axis=1, keepdims=True)
    with_bit, without = codes > 0, codes <= 0
    weights = np.log(with_bit.T @ shares / np.maximum(with_bit.sum(0), 1)[:, None] + 1e-9)
    weights -= np.log(without.T @ shares / np.maximum(without.sum(0), 1)[:, None] + 1e-9)
    # The margin that the worst-separated language has on average.
    margins = np.maximum((codes * (shares @ weights.T)).min(axis=0, initial=np.inf), 1e-3)
    return LanguageModel(list(table.index), codes, weights.T.copy(), margins)


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A function of a text column that gives ``struct<lang_pred, score, ambiguous>``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = map(shared.value.predict, texts)
        return pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"])

    return predict


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns one row per
    row: ``doc_id, lang_pred, score, ambiguous``. A null text, one without any
    letter, and every text when the model knows no language get ``und`` with
    score 0.
    """
    predict = language_of(docs.sparkSession, model)
    return docs.select("doc_id", predict(F.col("text")).alias("found")).select("doc_id", "found.*")
