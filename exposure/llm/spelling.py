"""Group spelling variants: words of a corpus that differ by one letter, and the form that each stands for.

Of two words that differ by one inserted, deleted or replaced letter, one half of the
shorter word is untouched.  So the vocabulary is dealt to blocks by halves of words:
two near words always meet in a block.  There, a bidirectional FM-index finds them.
It holds the words with marks between them, once forwards and once backwards.  Each
word's untouched half is matched exactly from its outer end; then the match is extended
across the other half with one error allowed.  What matches so far is always an
interval of ranks in the sorted suffixes of all words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.llm.storage import stored

# About so many words make up a block, and no half shared by more words stays whole.
BLOCK = 15_000
# An index takes space and time with the square of a word's length; from here on, halving goes on to the end instead.
LONG = 64
LETTERS = "a-zÀ-ÿ"


class WordIndex:
    """One direction of the FM-index: matches grow from the end of a word towards its start.

    Suffixes of all words are sorted, ties by the order of the words, as if each word
    ended with a mark of its own.  ``before`` counts, for every rank, each letter in
    front of the suffixes below that rank, so one look-up extends an interval by any letter.
    """

    def __init__(self, words: list[str]) -> None:
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.width = int(self.lengths.max(initial=0))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        alphabet, codes = np.unique(letters, return_inverse=True)
        size = len(alphabet)
        # Letters of each word from its end; past its start stands the mark, numbered after the letters.
        place = self.lengths.cumsum()
        self.letters = np.full((len(words), self.width + 1), size)
        for back in range(self.width):
            own = np.flatnonzero(self.lengths > back)
            self.letters[own, back] = codes[place[own] - 1 - back]

        suffixes = [word[start:] for word in words for start in range(len(word), -1, -1)]
        order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64)
        word = np.repeat(np.arange(len(words)), self.lengths + 1)
        back = np.arange(len(suffixes)) - np.repeat(place - self.lengths + np.arange(len(words)), self.lengths + 1)
        in_front = self.letters[word[order], back[order]]
        self.before = np.zeros((len(suffixes) + 1, size + 1), np.int32)
        self.before[np.arange(1, len(suffixes) + 1), in_front] = 1
        np.cumsum(self.before, axis=0, out=self.before)
        # Ranks start with the empty suffixes, one per word, followed by those of each letter.
        self.first = len(words) + np.append(0, np.cumsum(self.before[-1, :-1]))
        self.whole = word[order[in_front == size]]

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with one more letter in front."""
        return self.first[letter] + self.before[low, letter], self.first[letter] + self.before[high, letter]

    def near(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of words one error apart whose last letters, at least half of the shorter word, are equal."""
        count, mark = len(self.lengths), self.before.shape[1] - 1
        query = np.arange(count)
        low, high = np.zeros(count, np.int64), np.full(count, count)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for done in range(self.width + 1):
            erring = (self.lengths[query] - 1) // 2 <= done
            own, at, until = query[erring], low[erring], high[erring]
            state, letter = np.nonzero(self.before[until, :mark] > self.before[at, :mark])
            other = letter != self.letters[own[state], done]
            replaced = other & (done < self.lengths[own[state]])
            added_low, added_high = self.extend(at[state], until[state], letter)
            left_out = done < self.lengths[own]
            # A letter that stands for another, one too many in the match, and one too few.
            branches = (
                (own[state[replaced]], done + 1, added_low[replaced], added_high[replaced]),
                (own[state[other]], done, added_low[other], added_high[other]),
                (own[left_out], done + 1, at[left_out], until[left_out]),
            )
            found += [self._finish(*branch) for branch in branches]
            more = done < self.lengths[query]
            query, low, high = query[more], low[more], high[more]
            low, high = self.extend(low, high, self.letters[query, done])
        a, b = (np.concatenate(side) for side in zip(*found))
        return a[a != b], b[a != b]

    def _finish(self, query: np.ndarray, done: int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Match the rest of each query exactly; gives the queries that turn out whole words, and these words."""
        words = []
        while len(query):
            ends = self.lengths[query] == done
            mark = self.before.shape[1] - 1
            rank, until = self.before[low[ends], mark], self.before[high[ends], mark]
            words.append((query[ends][rank < until], self.whole[rank[rank < until]]))
            query, low, high = query[~ends], low[~ends], high[~ends]
            low, high = self.extend(low, high, self.letters[query, done])
            query, low, high, done = query[low < high], low[low < high], high[low < high], done + 1
        return tuple(np.concatenate(side) for side in zip(*words)) if words else (query, query)


def word_counts(texts: DataFrame, text_col: str, shortest: int) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts.

    Words are unbroken runs of at least ``shortest`` letters (A-Z, taken in lower
    case, a-z, and U+00C0 to U+00FF).  Each task counts the words of its texts before
    anything is shuffled.
    """
    run_of_letters = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def written() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                # Only ASCII letters change when bytes are put in lower case.
                counts.update(run_of_letters.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > 500_000:
                    yield written()
        yield written()

    return texts.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def halved(rows: DataFrame) -> DataFrame:
    """Each word under the halves that it can share with a near one: more letters in ``key``, fewer in ``rest``."""
    length = F.length("rest")
    sizes = F.array_distinct(F.array(F.floor(length / 2).cast("int"), F.floor((length - 1) / 2).cast("int")))
    cut = rows.withColumn("size", F.explode(sizes)).withColumn("end", F.explode(F.array(F.lit(True), F.lit(False))))
    start = F.when(F.col("end"), length - F.col("size") + 1).otherwise(1)
    return cut.select(
        "word",
        "n",
        # The first half chosen sets the end of the word from which it is matched.
        F.coalesce("from_end", "end").alias("from_end"),
        F.md5(F.concat_ws("|", "key", F.col("end").cast("string"), F.col("rest").substr(start, F.col("size"))).cast("binary")).alias("key"),
        F.col("rest").substr(F.when(F.col("end"), F.lit(1)).otherwise(F.col("size") + 1), length - F.col("size")).alias("rest"),
    )


def whole(words: DataFrame) -> DataFrame:
    """Words of which no half is chosen yet, as ``halved`` takes them."""
    return words.select("word", "n", F.lit(None).cast("boolean").alias("from_end"), F.lit("").alias("key"), F.col("word").alias("rest"))


def near_long_words(words: DataFrame) -> DataFrame:
    """As ``near_words``, for words of any length: they are halved until at most four letters are left to compare.

    Only words that share their halves with another one go on, so few do.
    """
    rows, pairs = halved(whole(words)), []
    while True:
        shared = rows.groupBy("key").agg(F.count("*").alias("words"), F.max(F.length("rest")).alias("longest")).where("words > 1")
        rows = stored(rows.join(shared.drop("words"), "key"))
        if rows.isEmpty():
            break
        short = rows.where("longest <= 4").select("key", "word", "n", "rest").distinct()
        other = short.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("rest").alias("other"))
        pairs.append(short.join(other, "key").where(F.levenshtein("rest", "other") == 1).select("word", "near", "near_n"))
        rows = halved(rows.where("longest > 4"))
    return reduce(DataFrame.union, pairs, words.limit(0).select("word", F.col("word").alias("near"), F.col("n").alias("near_n")))


def near_words(words: DataFrame) -> DataFrame:
    """For every word with near ones: ``word``, ``near`` (one of them) and its ``near_n``; pairs may repeat.

    A half that very many words share is not left to one task: these words are dealt
    again by the halves of what remains of them.
    """
    dealt = halved(whole(words.where(F.length("word") <= LONG)))
    parts = []
    while True:
        large = stored(dealt.where(F.length("rest") > 3).groupBy("key").count().where(F.col("count") > BLOCK).select("key"))
        if large.isEmpty():
            break
        parts.append(dealt.join(large, "key", "left_anti"))
        dealt = stored(halved(dealt.join(large, "key", "left_semi")))
    dealt = reduce(DataFrame.unionByName, parts, dealt)
    blocks = -(-3 * words.count() // BLOCK) or 1

    def search(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("word")
        own, n = block["word"].to_numpy(), block["n"].to_numpy()
        index = WordIndex(own.tolist() if block["from_end"].iloc[0] else [word[::-1] for word in own])
        a, b = np.unique(np.stack(index.near()), axis=1)
        return pd.DataFrame({"word": own[a], "near": own[b], "near_n": n[b]})

    placed = dealt.select("word", "n", "from_end", F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"))
    found = placed.groupBy("from_end", "block").applyInPandas(search, "word string, near string, near_n long")
    return found.union(near_long_words(words.where(F.length("word") >= LONG)))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every row of ``forms``: where the steps from word to ``form`` end."""
    reached = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        beyond = reached.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        step = stored(reached.join(beyond, "root", "left"))
        reached = step.select("word", F.coalesce("beyond", "root").alias("root"))
        if step.where("beyond is not null").isEmpty():
            return reached


def spelling_variants(texts: DataFrame, text_col: str = "text", shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of at least ``shortest`` letters and ``least`` occurrences, with the form that it is a variant of.

    Two words are near if they differ by exactly one inserted, deleted or replaced
    letter.  A word's ``form`` is its most frequent near word (of equals the first in
    code-point order) if that occurs at least ``ratio`` times as often; otherwise null.
    ``root`` is where the forms of forms end, the word itself if it has none.  Also
    gives ``n``, ``n_near`` and ``form_n``.  Null and empty texts have no words.
    """
    words = stored(word_counts(texts, text_col, shortest).where(F.col("n") >= least))
    # Ordered so that the smallest entry is the most frequent one.
    near = F.collect_set(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    found = near_words(words).groupBy("word").agg(near.alias("near"))
    best = F.array_min("near")
    ranked = words.join(found.select("word", F.size("near").cast("long").alias("n_near"), best.alias("best")), "word", "left")
    clear = -F.col("best.less") >= F.col("n") * ratio
    named = stored(
        ranked.select(
            "word",
            F.when(clear, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(clear, -F.col("best.less")).alias("form_n"),
        )
    )
    ends = roots(named.where("form is not null"))
    return named.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
