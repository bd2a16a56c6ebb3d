"""Language of a text by rank-order profiles of character n-grams.

A language's profile lists the most frequent n-grams (one to three characters,
word ends included) of its texts in order of frequency.  A document gets the
same kind of list, and its language is the one whose list it agrees with best:
the sum, over the document's n-grams, of how many places each is out of place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.llm.storage import stored

UNDETERMINED = "und"
WORDS = re.compile(r"[^\W\d_]+")
# No n-gram below this share of a language's n-grams can matter for its profile,
# and at most one over this many n-grams lie above it.
LEAST_SHARE = 1 / 10_000


def ngrams(text: str | None) -> np.ndarray:
    """The text's n-grams as numbers, 21 bits a character; none for a text without letters."""
    letters = " ".join(WORDS.findall((text or "").lower()))
    if not any(c.isalpha() for c in letters):
        return np.empty(0, np.int64)
    one = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    two = one[:-1] << 21 | one[1:]
    return np.concatenate([one[one != ord(" ")], two, two[:-1] << 21 | one[2:]])


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties by their number."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:size]]


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranked n-grams of each language; ``ranks`` has one row a language, ``size`` where it lacks the n-gram."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def of(cls, profiles: dict[str, np.ndarray], size: int) -> LanguageProfiles:
        languages = tuple(sorted(profiles))
        grams = np.unique(np.concatenate([np.empty(0, np.int64), *(profiles[k] for k in languages)]))
        ranks = np.full((len(languages), len(grams)), size, np.int64)
        for row, k in zip(ranks, languages):
            row[np.searchsorted(grams, profiles[k])] = np.arange(len(profiles[k]))
        return cls(languages, grams, ranks, size)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The closest language and how well it agrees, 0 to 1; ``und`` and 0 for a text without letters."""
        own = ranked(ngrams(text), self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        known = self.grams[at] == own
        places = np.abs(self.ranks[:, at] - np.arange(len(own)))
        out_of_place = np.where(known & (self.ranks[:, at] < self.size), places, self.size).sum(1)
        best = int(out_of_place.argmin())
        return self.languages[best], 1 - float(out_of_place[best]) / (self.size * len(own))


def learn_profiles(texts: DataFrame, text_col: str, lang_col: str, size: int = 400, sample: int = 3_000) -> LanguageProfiles:
    """Learn a profile of ``size`` n-grams for each non-null value of ``lang_col``.

    About ``sample`` different texts of each language are read for it, chosen by a hash
    of the text; languages with fewer give all of theirs.  Copies of a text count once.
    """
    known = texts.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    different = {r[0]: r[1] for r in known.groupBy(lang_col).agg(F.approx_count_distinct(text_col)).collect()}
    if not different:
        return LanguageProfiles.of({}, size)
    share = F.create_map(*[F.lit(x) for k, n in different.items() for x in (k, min(1.0, sample / n))])
    drawn = F.pmod(F.xxhash64(text_col), F.lit(1_000_003)) / 1_000_003 < share[F.col(lang_col)]

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for lang, own in part.groupby("lang"):
                for start in range(0, len(own), 500):
                    grams = np.concatenate([ngrams(t) for t in own["text"].iloc[start : start + 500]])
                    values, counts = np.unique(grams, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": values, "n": counts})

    sampled = known.where(drawn).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).distinct()
    counted = stored(sampled.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = {r[0]: r[1] for r in counted.groupBy("lang").agg(F.sum("n")).collect()}
    if not totals:
        return LanguageProfiles.of({}, size)
    least = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, n * LEAST_SHARE)])
    frequent = counted.where(F.col("n") >= least[F.col("lang")]).toPandas().sort_values(["n", "gram"], ascending=[False, True])
    return LanguageProfiles.of({k: own["gram"].to_numpy()[:size] for k, own in frequent.groupby("lang")}, size)


def language_of(text: Column, profiles: LanguageProfiles) -> Column:
    """A struct of ``lang`` and ``score`` for each text, read whole."""

    @F.pandas_udf("lang string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame([profiles.predict(t) for t in part], columns=["lang", "score"])

    return predict.asNondeterministic()(text)
