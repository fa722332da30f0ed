"""Grouping of spelling variants: rare words that are one edit away from a common one.

Words hang in a trie whose levels are counts of letter groups: how many letters
of the first group a word has, then of the second, and so on. Words one edit
apart differ by at most one letter too many in one group and one too few in
another, so a search follows the word's own counts and may leave them once
upwards and once downwards. The few words at the leaves it reaches are compared
letter by letter.

The upper levels of the trie are spread over the cluster: each of their nodes
is one group of a shuffle, and a word visits the groups that its budget allows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforge.llm.tables import keep

#: Letters counted together, one trie level each; all other letters are the last level.
LETTER_GROUPS = ["e", "aá", "tf", "nñ", "ií", "oó", "rq", "sß", "lk", "cg", "hw", "dj", "uü", "mb", "éè"]
_LEVEL = {letter: level for level, letters in enumerate(LETTER_GROUPS) for letter in letters}
#: Words below a trie node that are kept as one leaf.
_LEAF = 8
#: Words that one subtree should not exceed; more levels are spread over the cluster until it holds.
_SUBTREE = 20_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def group_counts(word: str) -> tuple[int, ...]:
    """How many letters of each group ``word`` has."""
    counts = [0] * (len(LETTER_GROUPS) + 1)
    for letter in word:
        counts[_LEVEL.get(letter, -1)] += 1
    return tuple(counts)


def one_edit(first: str, second: str) -> bool:
    """Whether the words differ by exactly one inserted, deleted or replaced letter."""
    longer = len(second) - len(first)
    if longer < 0:
        return one_edit(second, first)
    if longer > 1:
        return False
    for place, letter in enumerate(first):
        if letter != second[place]:
            return first[place + 1 - longer :] == second[place + 1 :]
    return longer == 1


class Trie:
    """Words arranged by their successive letter-group counts."""

    def __init__(self, words: list[str]):
        self._root = self._node([(group_counts(word), word) for word in words], 0)

    def _node(self, members: list[tuple], level: int) -> dict | list[str]:
        if len(members) <= _LEAF or level > len(LETTER_GROUPS):
            return [word for _, word in members]
        children: dict = {}
        for member in members:
            children.setdefault(member[0][level], []).append(member)
        return {count: self._node(part, level + 1) for count, part in children.items()}

    def reachable(self, counts: tuple[int, ...]) -> list[str]:
        """Words below the nodes that ``counts`` reaches with one letter more and one less."""
        found: list[str] = []
        waiting = [(self._root, 0, True, True)]
        while waiting:
            node, level, more, less = waiting.pop()
            if isinstance(node, list):
                found += node
                continue
            count = counts[level]
            if count in node:
                waiting.append((node[count], level + 1, more, less))
            if more and count + 1 in node:
                waiting.append((node[count + 1], level + 1, False, less))
            if less and count - 1 in node:
                waiting.append((node[count - 1], level + 1, more, False))
        return found


class Leaves:
    """Words that a search reached, by the beginnings and ends that one edit leaves alone.

    An edit in the second half of a word of ``length`` letters leaves its first
    letters as they are, one in the first half its last letters.
    """

    def __init__(self, words: list[str], length: int):
        self._size = (length - 1) // 2
        self._starts, self._ends = defaultdict(list), defaultdict(list)
        for word in words:
            self._starts[word[: self._size]].append(word)
            self._ends[word[len(word) - self._size :]].append(word)

    def sharing_half(self, word: str) -> list[str]:
        start, end = word[: self._size], word[len(word) - self._size :]
        others = [other for other in self._ends.get(end, ()) if not other.startswith(start)]
        return self._starts.get(start, []) + others


def _visits(counts: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
    """Upper trie nodes after this one that may hold words one edit away."""
    for up in range(len(counts)):
        more = (*counts[:up], counts[up] + 1, *counts[up + 1 :])
        yield more
        # A letter less in a later group; less in an earlier one leads to a node before this.
        for down in range(up + 1, len(counts)):
            if more[down]:
                yield (*more[:down], more[down] - 1, *more[down + 1 :])


def word_counts(docs: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """``word, n``: the Latin-letter words of all texts and how often they occur.

    Reads ``text`` and ignores other columns. Only A-Z are lower-cased. Words of
    fewer than ``shortest`` letters or with fewer than ``fewest`` occurrences are
    left out; null and empty texts have no words.
    """
    lowered = F.translate("text", _CAPITALS, _CAPITALS.lower())
    runs = F.regexp_extract_all(lowered, F.lit(f"[a-zÀ-ÿ]{{{shortest},}}"), 0)
    counted = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= fewest)


def _upper_levels(located: DataFrame) -> int:
    """How many trie levels to spread so that no subtree holds too many words."""
    levels = F.explode(F.sequence(F.lit(1), F.lit(len(LETTER_GROUPS) + 1)))
    nodes = located.select("path", levels.alias("levels"))
    sizes = nodes.groupBy("levels", F.expr("substring_index(path, ',', levels)")).count()
    fitting = sizes.groupBy("levels").agg(F.max("count").alias("size")).where(F.col("size") <= _SUBTREE)
    # Below the last level stand only words of equal counts in every group.
    return fitting.agg(F.min("levels")).first()[0] or len(LETTER_GROUPS) + 1


def _links(group: pd.DataFrame) -> pd.DataFrame:
    """Links between the words at home in one subtree, and to those that visit it."""
    home = group[group["home"]]
    occurrences = dict(zip(home["word"], home["n"]))
    trie, reached, rows = Trie(list(occurrences)), {}, []
    for word, n, at_home in zip(group["word"], group["n"], group["home"]):
        counts = group_counts(word)
        if counts not in reached:
            reached[counts] = Leaves(trie.reachable(counts), len(word))
        for other in reached[counts].sharing_half(word):
            if (word < other or not at_home) and one_edit(word, other):
                rows.append((word, n, other, occurrences[other]))
    return pd.DataFrame(rows, columns=["a", "n_a", "b", "n_b"])


def near_words(words: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b``: every two of ``words`` that are one edit apart, once.

    ``words`` has distinct words and their number of occurrences ``n``.
    """

    @F.pandas_udf("string")
    def path(column: pd.Series) -> pd.Series:
        return column.map(lambda word: ",".join(map(str, group_counts(word))))

    located = keep(words.select("word", "n", path("word").alias("path")))
    levels = _upper_levels(located)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n, way in zip(batch["word"], batch["n"], batch["path"]):
                counts = tuple(map(int, way.split(",")[:levels]))
                rows.append((str(counts), word, n, True))
                rows += [(str(node), word, n, False) for node in _visits(counts)]
            yield pd.DataFrame(rows, columns=["node", "word", "n", "home"])

    spread = located.mapInPandas(visits, "node string, word string, n long, home boolean")
    return spread.groupBy("node").applyInPandas(_links, "a string, n_a long, b string, n_b long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms from each word of ``forms`` ends.

    A form is at least ten times as common as its word, so chains are short; every
    step doubles the part of them that is covered.
    """
    now = keep(forms.select("word", F.col("form").alias("root")))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("end"))
        moved = now.join(further, "root", "left")
        if moved.where("end IS NOT NULL").isEmpty():
            return now
        now = keep(moved.select("word", F.coalesce("end", "root").alias("root")))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The common word that each word is probably a variant of.

    Takes distinct ``word`` and ``n`` as ``word_counts`` gives them. A word's form
    is its commonest word one edit away (on ties the first in code-point order) if
    that is at least ``times`` as common; its root is where the forms lead in the
    end. Returns ``word, form, root, n, n_near, form_n``, one row per word.
    """
    pairs = near_words(words)
    directions = """inline(array(
        struct(a AS word, n_a AS n, -n_b AS less, b AS near),
        struct(b AS word, n_b AS n, -n_a AS less, a AS near)
    ))"""
    nearest = pairs.selectExpr(directions).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct("less", "near")).alias("best")
    )
    is_form = -F.col("best.less") >= times * F.col("n")
    nearest = keep(
        nearest.select(
            "word", "n_near",
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(nearest.where("form IS NOT NULL"))
    return words.join(nearest, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n",
    )
