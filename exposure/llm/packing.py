"""Pack tokenized documents into training sequences with little padding.

Windows are filled online by the sum-of-squares rule: an array counts the partly
filled windows at each fill level, and a document goes to the level that keeps the
sum of the squared counts smallest.  Windows then rarely pile up at one level, so
most of them find a document that fills them.

Every task packs the documents of its partition by itself, so nothing is shuffled.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

END_OF_DOCUMENT = 1
# White space for Python that the tokenizer's own rules take for characters.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# A mark between a letter and white space is a token of its own, so it needn't make a new word of each word.
LAST_MARK = re.compile(r"(?<=[a-z])[.,](?=\s)")


class WordTokenizer:
    """Token ids of texts for a tokenizer that drops white space and never joins across it.

    Most words repeat, so the ids of each word are kept; the store starts anew
    when it holds ``most`` words.
    """

    def __init__(self, definition: str, most: int = 800_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.most = most
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words.

        Words of letters alone end with one token that ends a word, so they are
        encoded as a single text, at half the cost, and told apart by these.
        """
        plain, other = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        ids = np.frombuffer(self._encode([" ".join(plain)])[0], "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(plain):
            whole, places = ids.tobytes(), [0, *(ends * 4).tolist()]
            self.known.update(zip(plain, [whole[a:b] for a, b in zip(places, places[1:])]))
        else:
            other = words
        self.known.update(zip(other, self._encode(other)))

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text.  New words of all texts are encoded together, which saves calls."""
        words = [LAST_MARK.sub(r" \g<0>", text).split() for text in texts]
        new = set().union(*words) - self.known.keys()
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = set().union(*words)
        if new:
            self._learn(list(new))
        known = self.known.__getitem__
        return [
            np.frombuffer(self._encode([text])[0] if any(c in text for c in SEPARATORS) else b"".join(map(known, own)), "<u4")
            for text, own in zip(texts, words)
        ]


def portions(batch: pa.RecordBatch, most_rows: int = 500, most_characters: int = 4_000_000) -> Iterator[list[tuple]]:
    """The rows of a batch (an id and a text; null becomes empty) in lists of limited size."""
    rows, characters = [], 0
    for document, text in zip(*(column.to_pylist() for column in batch.columns)):
        rows.append((document, text or ""))
        characters += len(rows[-1][1])
        if len(rows) == most_rows or characters > most_characters:
            yield rows
            rows, characters = [], 0
    if rows:
        yield rows


class Packer:
    """Fills windows of ``size`` tokens; ``closed`` collects the finished ones as lists of (document, start, ids).

    At most ``most_open`` windows stay partly filled, which bounds the memory (32 MB for
    windows of 2,048 tokens).  Beyond that, the start of the next document is cut off
    to fill the fullest ones; the rule itself seldom needs a quarter as many.
    """

    def __init__(self, size: int, most_open: int = 4096) -> None:
        self.size, self.most_open = size, most_open
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list]] = {}
        self.closed: list[list] = []

    def _put(self, level: int, piece: tuple) -> None:
        """Add a piece to a window at ``level`` (0: a new one)."""
        window = []
        if level:
            window = self.open[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        level += len(piece[2])
        if level == self.size:
            self.closed.append(window)
        else:
            self.open.setdefault(level, []).append(window)
            self.counts[level] += 1

    def add(self, document: object, ids: np.ndarray) -> None:
        start = 0
        while len(ids) - start >= self.size:
            self._put(0, (document, start, ids[start : start + self.size]))
            start += self.size
        while start < len(ids) and self.counts.sum() >= self.most_open:
            fullest = int(np.flatnonzero(self.counts)[-1])
            cut = min(self.size - fullest, len(ids) - start)
            self._put(fullest, (document, start, ids[start : start + cut]))
            start += cut
        rest = len(ids) - start
        if rest:
            levels = np.append(0, np.flatnonzero(self.counts[: self.size - rest + 1]))
            reached = levels + rest
            # How the sum of squares changes: one window leaves its level, and one arrives unless it is full.
            change = np.where(levels > 0, 1 - 2 * self.counts[levels], 0) + np.where(reached < self.size, 2 * self.counts[reached] + 1, 0)
            best = levels[len(levels) - 1 - int(change[::-1].argmin())]
            # A copy, so that an open window doesn't hold on to the whole of a long document.
            self._put(int(best), (document, start, ids[start:].copy()))

    def finish(self) -> None:
        """Join what the open windows hold into full windows; the rest gives sequences whose lengths are powers of two."""
        pieces = [piece for level in sorted(self.open) for window in self.open[level] for piece in window]
        left = sum(len(ids) for _, _, ids in pieces)
        self.open.clear()
        self.counts[:] = 0
        while left:
            length = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= length
            window = []
            while length:
                document, start, ids = pieces.pop()
                window.append((document, start, ids[:length]))
                if len(ids) > length:
                    pieces.append((document, start + length, ids[length:]))
                length -= len(window[-1][2])
            self.closed.append(window)


def pack(texts: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, with_ids: bool = False) -> DataFrame:
    """Cut and pack all texts into sequences of at most ``size`` tokens.

    ``tokenizer`` is the content of a tokenizer file.  A document's ids end with
    ``END_OF_DOCUMENT``; a null or empty text has that id alone.  Returns one row for
    each piece: the document's id, ``start`` and ``length`` in its ids, their CRC-32,
    ``doc_tokens``, ``sequence_id`` and ``offset`` there, and the ``ids`` on request.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast({"definition": tokenizer})
    kind = texts.schema[id_col].dataType
    numbers = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    schema = T.StructType([T.StructField(id_col, kind), *(T.StructField(name, T.LongType()) for name in numbers)])
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))
    id_type = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process keeps the broadcast value, so the tasks it runs share the words learned so far.
        if "words" not in shared.value:
            shared.value["words"] = WordTokenizer(shared.value["definition"])
        words, packer = shared.value["words"], Packer(size)
        sequence = TaskContext.get().partitionId() << 40

        def written() -> pa.RecordBatch:
            nonlocal sequence
            rows, values = [], []
            for window in packer.closed:
                offset = 0
                for (doc, tokens), start, ids in window:
                    rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), tokens, sequence, offset))
                    values.append(ids)
                    offset += len(ids)
                sequence += 1
            packer.closed.clear()
            columns = list(zip(*rows)) or [()] * 7
            arrays = [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])]
            if with_ids:
                ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
                arrays.append(pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *(v.astype(np.int32) for v in values)])))
            return pa.RecordBatch.from_arrays(arrays, schema.names)

        for batch in batches:
            for rows in portions(batch):
                for (document, _), found in zip(rows, words.ids([text for _, text in rows])):
                    ids = np.append(found, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    packer.add((document, len(ids)), ids)
                yield written()
        packer.finish()
        yield written()

    return texts.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
