"""Toxic spans by a linear-chain conditional random field.

Every word of a text is clean or toxic. The odds of a word come from weights of
its letters, those of a text from how its words follow one another: the forward
and backward passes give the probability that each word is toxic, given all
others. These probabilities add up to the score of the text and mark the spans.

Labels are known for whole documents only. Words get theirs from them: toxic are
those words of toxic documents whose beginning is far commoner there than in
clean ones. Where a few documents are too little to tell toxic words for certain,
the score of a text still follows from how far its words lean to toxic documents.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforge.llm.text import Memo

_WORD = re.compile(r"\w+")
#: Lengths of word beginnings that have a weight of their own, beside the whole word.
_BEGINNINGS = range(3, 9)
#: Texts that are tagged together.
_SLICE = 200
#: Documents of the sample that must hold a beginning for it to have a weight.
_FEWEST_DOCUMENTS = 5
#: A beginning marks toxic words if it is so many times as common in toxic documents.
_TIMES_COMMONER = 8
#: Documents that must hold a beginning for it to lean to toxic ones.
_FEWEST_LEANING = 3
#: Logs of how much commoner it is there count from here on.
_LEAST_LEANING = 1.5


def beginnings(word: str) -> list[str]:
    """The whole word, with a space after it, and its beginnings, in lower case."""
    word = word.lower()
    return [f"{word} ", *(word[:size] for size in _BEGINNINGS if size <= len(word))]


@dataclass
class Chain:
    """Odds of going from clean to toxic, toxic to clean and toxic to toxic; clean to clean is 1.

    Words of several texts stand in one array, with a word of odds 0, which is
    clean for certain, between them and at both ends.
    """

    start: float = 1.0
    end: float = 1.0
    stay: float = 1.0

    def forward(self, odds: np.ndarray) -> np.ndarray:
        """Odds that each word is toxic given it and all words before.

        Every word needs the one before it. All are computed at once, again and
        again, until none changes; influence fades within a few words.
        """
        found = odds * self.start
        while True:
            before = np.append(0.0, found[:-1])
            better = odds * (self.start + self.stay * before) / (1 + self.end * before)
            if np.allclose(better, found, rtol=1e-10, atol=0):
                return better
            found = better

    def passes(self, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``forward``, and the same from the other end."""
        mirrored = Chain(self.end, self.start, self.stay)
        return self.forward(odds), mirrored.forward(odds[::-1])[::-1]

    def marginals(self, odds: np.ndarray) -> np.ndarray:
        """Probability that each word is toxic, given all words."""
        before, behind = self.passes(odds)
        after = np.append(behind[1:], 0.0)
        toxic = before * (self.end + self.stay * after)
        return toxic / (toxic + 1 + self.start * after)


def evidence(marginals: np.ndarray, starts: np.ndarray, leaning: np.ndarray) -> np.ndarray:
    """What the score of each text depends on: toxic words in all, their share, the surest one, and all leanings.

    ``starts`` has the place before each text, where a word of odds 0 stands, and
    the place of the last such word; ``leaning`` the sum over the words of each text.
    """
    total = np.add.reduceat(marginals, starts[:-1])
    most = np.maximum.reduceat(marginals, starts[:-1])
    words = np.diff(starts) - 1
    lean = np.log1p(leaning / (np.sqrt(words) + 5))
    return np.column_stack([np.ones(len(total)), np.log(total + 0.05), np.log(total / (words + 10) + 1e-4), most, lean])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class ToxicityModel:
    """Weights of word beginnings, the chain, the weights of a text's evidence, and leanings of beginnings."""

    weights: dict[str, float]
    chain: Chain
    scale: np.ndarray
    leanings: dict[str, float]

    def odds(self, word: str) -> float:
        known = [self.weights[part] for part in beginnings(word) if part in self.weights]
        return exp(min(sum(known, self.weights.get("", 0.0)), 25.0))

    def leaning(self, word: str) -> float:
        return sum(self.leanings.get(part, 0.0) for part in beginnings(word))

    def tag(
        self, texts: list[str | None], odds: Mapping[str, float], leaning: Mapping[str, float] | None = None
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Score of every text, and how likely each of its words is toxic.

        ``odds`` and ``leaning`` map words to what the methods of these names return.
        """
        leaning = Memo(self.leaning) if leaning is None else leaning
        flat, starts, leanings = [0.0], [0], []
        for text in texts:
            words = _WORD.findall(text or "")
            flat += map(odds.__getitem__, words)
            leanings.append(sum(map(leaning.__getitem__, words)))
            starts.append(len(flat))
            flat.append(0.0)
        marginals, places = self.chain.marginals(np.array(flat)), np.array(starts)
        scores = _sigmoid(evidence(marginals, places, np.array(leanings, float)) @ self.scale)
        return scores, [marginals[start + 1 : stop] for start, stop in zip(starts, starts[1:])]


def _spell(texts: list[list[str]]) -> tuple[list[np.ndarray], list[str]]:
    """The texts as numbers of their distinct words, and these words."""
    numbers: dict[str, int] = {}
    spelt = [np.array([numbers.setdefault(word, len(numbers)) for word in text], np.int64) for text in texts]
    return spelt, list(numbers)


def _weighted_parts(
    spelt: list[np.ndarray], words: list[str], labels: np.ndarray
) -> tuple[dict, set, tuple[Counter, Counter]]:
    """Numbers of the beginnings that get a weight, those that mark toxic words, and how many documents hold each.

    The last are two counts, of clean and of toxic documents.
    """
    parts = list(map(beginnings, words))
    held, toxic_held, count = Counter(), Counter(), (Counter(), Counter())
    size = [1, 1]
    for text, label in zip(spelt, labels):
        found = Counter()
        for word, times in zip(*(x.tolist() for x in np.unique(text, return_counts=True))):
            for part in parts[word]:
                found[part] += times
        held.update(found.keys())
        count[label].update(found)
        size[label] += len(text)
        if label:
            toxic_held.update(found.keys())
    limit = _TIMES_COMMONER * size[1] / size[0]
    kept = [part for part, documents in held.items() if documents >= _FEWEST_DOCUMENTS]
    marking = {
        part
        for part in kept
        if toxic_held[part] >= _FEWEST_DOCUMENTS and count[1][part] >= limit * (count[0][part] + 1)
    }
    return {part: number for number, part in enumerate(["", *kept])}, marking, (held - toxic_held, toxic_held)


def _leanings(held: tuple[Counter, Counter], clean: int, toxic: int, without: tuple[int, int] = (0, 0)) -> dict:
    """How much commoner each beginning is in toxic documents than in clean ones, as a log, where it is much.

    ``held`` counts the clean and the toxic documents of each beginning, out of
    ``clean`` and ``toxic`` ones. ``without`` leaves out so many of either that
    hold it: a document says nothing of its own label.
    """
    found, share = {}, toxic / (clean + toxic)
    for part, in_toxic in held[1].items():
        in_clean, in_toxic = held[0][part] - without[0], in_toxic - without[1]
        if in_clean + in_toxic >= _FEWEST_LEANING:
            lean = log((in_toxic + share) / (max(in_clean, 0) + 1 - share) * clean / toxic) - _LEAST_LEANING
            if lean > 0:
                found[part] = lean
    return found


def train(texts: list[str | None], labels: list[int], rounds: int = 15, rate: float = 0.5) -> ToxicityModel:
    """Fit the field to the words of labelled texts, then the score to the texts.

    Without texts of both labels every score is the share of toxic ones.
    """
    truth = np.array(labels, np.int64)
    share = float(truth.mean()) if labels else 0.0
    constant = np.array([np.log((share + 1e-9) / (1 - share + 1e-9)), 0, 0, 0, 0])
    if share in (0.0, 1.0):
        return ToxicityModel({"": -25.0}, Chain(), constant, {})

    spelt, words = _spell([_WORD.findall(text or "") for text in texts])
    numbers, marking, held = _weighted_parts(spelt, words, truth)
    # Every word has the general weight "" and those of its beginnings.
    parts = [[0, *(numbers[part] for part in beginnings(word) if part in numbers)] for word in words]
    flat = np.array([part for own in parts for part in own])
    owner = np.repeat(np.arange(len(parts)), list(map(len, parts)))
    marked = np.array([not marking.isdisjoint(beginnings(word)) for word in words])

    # One array of all words, with number -1 between the texts and at both ends.
    everything = np.concatenate([[-1], *(np.append(text, -1) for text in spelt)])
    starts = np.cumsum([0, *(len(text) + 1 for text in spelt)])
    toxic = np.append(marked, False)[everything]
    toxic &= np.append(np.repeat(truth, np.diff(starts)), 0).astype(bool)
    real = everything >= 0
    ends = np.array([~toxic[:-1] & toxic[1:], toxic[:-1] & ~toxic[1:], toxic[:-1] & toxic[1:]]).sum(axis=1)

    weights, chain, turns = np.zeros(len(numbers)), Chain(), np.zeros(3)
    # Squared gradients so far: each weight gets steps of its own size.
    moved, turned = np.full(len(numbers), 1e-6), np.full(3, 1e-6)

    def odds() -> np.ndarray:
        own = np.exp(np.clip(np.bincount(owner, weights[flat]), -25, 25))
        return np.append(own, 0.0)[everything]

    for _ in range(rounds):
        own = odds()
        before, behind = chain.passes(own)
        excess = chain.marginals(own) - toxic
        after = behind[1:]
        pairs = np.array([chain.start * after, chain.end * before[:-1], chain.stay * before[:-1] * after])
        slope = np.bincount(flat, np.bincount(everything[real], excess[real])[owner]) + 0.01 * weights
        moved += slope**2
        weights -= rate * slope / np.sqrt(moved)
        turn = (pairs / (1 + pairs.sum(axis=0))).sum(axis=1) - ends
        turned += turn**2
        turns -= rate * turn / np.sqrt(turned)
        chain = Chain(*np.exp(np.clip(turns, -10, 10)))

    sizes, leaning = np.bincount(truth).tolist(), np.zeros(len(truth))
    for label, without in enumerate([(1, 0), (0, 1)]):
        others = _leanings(held, *sizes, without)
        own = np.array([sum(others.get(part, 0.0) for part in beginnings(word)) for word in words])
        leaning[truth == label] = [own[text].sum() for text, other in zip(spelt, truth) if other == label]
    rows, scale = evidence(chain.marginals(odds()), starts, leaning), constant
    for _ in range(20):  # Newton's method with a weak pull to 0
        guess = _sigmoid(rows @ scale)
        curve = (rows * (guess * (1 - guess))[:, None]).T @ rows + 0.1 * np.eye(5)
        scale = scale - np.linalg.solve(curve, rows.T @ (guess - truth) + 0.1 * scale)
    return ToxicityModel(dict(zip(numbers, weights.tolist())), chain, scale, _leanings(held, *sizes))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> DataFrame:
    """``text`` and ``toxic`` of at most ``rows`` labelled documents, drawn by a hash of their id."""
    drawn = (
        labels.where(F.col("toxic").isin(0, 1))
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(rows)
    )
    # No larger than ``rows``, so every task can hold it.
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def train_toxicity_model(labelled: DataFrame) -> ToxicityModel:
    """The model learnt, in one task, from a bounded number of rows of ``text`` and ``toxic`` (0 or 1)."""

    def learn(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("deal")
        return pd.DataFrame({"model": [pickle.dumps(train(list(sample["text"]), list(sample["toxic"])))]})

    dealt = labelled.select("text", "toxic", F.xxhash64("text", "toxic").alias("deal"), F.lit(0).alias("task"))
    learnt = dealt.groupBy("task").applyInPandas(learn, "model binary").first()
    return pickle.loads(learnt["model"]) if learnt else train([], [])


def toxic_spans(text: str, marginals: np.ndarray) -> list[dict[str, int]]:
    """First and last offsets, in code points, of neighbouring words that are rather toxic than not."""
    spans, last = [], -1
    for number, word in enumerate(_WORD.finditer(text)):
        if marginals[number] < 0.5:
            continue
        if last == number - 1 and spans:
            spans[-1]["stop"] = word.end()
        else:
            spans.append({"start": word.start(), "stop": word.end()})
        last = number
    return spans


def tag_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every text, and where its toxic spans are.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns one row per
    row: ``doc_id, score, predicted, spans``; a score of ``threshold`` or more
    predicts 1, and ``spans`` lists offsets ``start`` and ``stop`` in code points.
    A text without words, null ones too, has the score of no evidence and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        odds, leaning = Memo(model.odds, limit=500_000), Memo(model.leaning, limit=500_000)
        for batch in batches:
            for start in range(0, len(batch), _SLICE):
                part = batch.iloc[start : start + _SLICE]
                scores, marginals = model.tag(list(part["text"]), odds, leaning)
                spans = [
                    toxic_spans(text, own) if own.max(initial=0) >= 0.5 else []
                    for text, own in zip(part["text"], marginals)
                ]
                odds.trim()
                leaning.trim()
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": scores, "spans": spans})

    tagged = docs.select("doc_id", "text").mapInPandas(
        per_batch, "doc_id long, score double, spans array<struct<start: int, stop: int>>"
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return tagged.select("doc_id", "score", predicted.alias("predicted"), "spans")
