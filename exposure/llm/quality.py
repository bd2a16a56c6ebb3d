"""Quality of a text by gradient-boosted trees over statistics of the document.

Statistics are binned once, so each split is found from histograms of gradients.
The trees all have the same depth and are kept as flat arrays, so that numpy walks
all trees for all documents of a batch at once, level by level.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_chars", "log_words", "word_length", "upper_share", "digit_share", "mark_share", "symbol_share", "wide_share",
    "space_share", "distinct_words", "top_word_share", "upper_words", "repeated_lines", "words_a_line", "last_mark_share", "single_words",
)
_ASCII = [chr(i) for i in range(128)]
UPPER = np.array([c.isupper() for c in _ASCII])
LOWER = np.array([c.islower() for c in _ASCII])
DIGIT = np.array([c.isdigit() for c in _ASCII])
SPACE = np.array([c.isspace() for c in _ASCII])
MARK = np.array([c in ".,;:?'\"()-" for c in _ASCII])
SYMBOL = ~(UPPER | LOWER | DIGIT | SPACE | MARK)


def statistics(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for a whole text; null counts as empty."""
    text = text or ""
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    plain, size = raw[:128], max(1, int(raw.sum()))
    letters = max(1, int(plain[UPPER | LOWER].sum()))
    words = text.split()
    n, seen = max(1, len(words)), Counter(words)
    lines = [line for line in text.split("\n") if line]
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        sum(map(len, words)) / n,
        plain[UPPER].sum() / letters,
        plain[DIGIT].sum() / size,
        plain[MARK].sum() / size,
        plain[SYMBOL].sum() / size,
        raw[128:].sum() / size,
        plain[SPACE].sum() / size,
        len(seen) / n,
        max(seen.values(), default=0) / n,
        sum(c for w, c in seen.items() if w.isupper()) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        np.log1p(len(words) / max(1, len(lines))),
        sum(line[-1] in ".!?" for line in lines) / max(1, len(lines)),
        sum(c == 1 for c in seen.values()) / n,
    ]


@dataclass(frozen=True)
class BoostedTrees:
    """``depth`` levels of splits for each tree, then its leaves; the score is the logistic of their sum."""

    depth: int
    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``values``."""
        trees = np.arange(len(self.features))
        node = np.zeros((len(values), len(trees)), np.int64)
        rows = np.arange(len(values))[:, None]
        for _ in range(self.depth):
            node = 2 * node + 1 + (values[rows, self.features[trees, node]] > self.limits[trees, node])
        total = self.leaves[trees, node - (2**self.depth - 1)].sum(1) + self.start
        return 1 / (1 + np.exp(-total))


def fit_trees(
    values: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.1, bins: int = 64, least: float = 2.0, ridge: float = 1.0
) -> BoostedTrees:
    """Boost ``trees`` trees on the logistic loss; without rows every score is 0.5."""
    nodes = 2**depth - 1
    features, limits = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf)
    leaves = np.zeros((trees, nodes + 1))
    if not len(labels):
        return BoostedTrees(depth, 0.0, features, limits, leaves)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in values.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, values.T)], 1)
    share = np.clip(labels.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(labels), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            gain = np.zeros((width, len(edges), bins))
            for f in range(len(edges)):
                cell = (node - first) * bins + binned[:, f]
                s = np.bincount(cell, slope, width * bins).reshape(width, bins)
                b = np.bincount(cell, bend, width * bins).reshape(width, bins)
                left, heavy = s.cumsum(1), b.cumsum(1)
                all_s, all_b = left[:, -1:], heavy[:, -1:]
                better = left**2 / (heavy + ridge) + (all_s - left) ** 2 / (all_b - heavy + ridge) - all_s**2 / (all_b + ridge)
                gain[:, f] = np.where((heavy >= least) & (all_b - heavy >= least), better, 0)
            best = gain.reshape(width, -1).argmax(1)
            f, cut = np.divmod(best, bins)
            split = gain.reshape(width, -1).max(1) > 0
            features[tree, first : first + width] = f
            limits[tree, first : first + width] = [edges[i][c] if ok else np.inf for i, c, ok in zip(f, cut, split)]
            node = 2 * node + 1 + (values[np.arange(len(node)), features[tree, node]] > limits[tree, node])
        leaf = node - nodes
        leaves[tree] = rate * np.bincount(leaf, slope, nodes + 1) / (np.bincount(leaf, bend, nodes + 1) + ridge)
        total += leaves[tree, leaf]
    return BoostedTrees(depth, start, features, limits, leaves)


def statistics_of(text: Column) -> Column:
    """The document statistics of each text as an array."""

    @F.pandas_udf("array<double>")
    def measure(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([np.asarray(statistics(t), np.float64) for t in part], dtype=object)

    return measure(text)


def learn_quality(texts: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample: int = 20_000) -> BoostedTrees:
    """Fit trees to the labelled texts, or to ``sample`` of them drawn by a hash of their id.

    A label belongs to every text with its id.  Null ids and labels teach nothing;
    of an id's several labels the smallest counts.
    """
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"))
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = (
        texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(drawn), "id")
        .select("label", statistics_of(F.col("text")).alias("values"))
        .toPandas()
    )
    values = np.array(rows["values"].tolist(), np.float64).reshape(-1, len(FEATURES))
    return fit_trees(values, rows["label"].to_numpy(np.float64))


def quality_of(text: Column, model: BoostedTrees) -> Column:
    """The score of each whole text, 0 to 1: how likely its label is 1."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            values = np.array([statistics(t) for t in part], np.float64).reshape(-1, len(FEATURES))
            yield pd.Series(model.score(values))

    return score.asNondeterministic()(text)
