"""SentencePiece encoding and decoding over a lattice of pieces.

Pieces never join across a space, nor at a character that is only ever a piece by
itself (digits and line ends in many models), so texts are cut there into words.
The new words of many texts are encoded together: all their substrings are joined
with the pieces, which gives each word a lattice of what can stand where, and a fold
over the lattice picks the path.  For a model of merges, that means joining
neighbours in the order of the pieces' scores.

Each task does this for its own texts and keeps the words it has seen, so nothing is
shuffled.  The models must be of merges with byte pieces for unknown characters.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# The fold takes time with the square of a word's length, so the few longer words go to the library itself.
LONGEST_WORD = 40
# Texts and words are taken in portions of about so many characters, which bounds the memory of a task.
TEXT_PORTION, WORD_PORTION = 2_000_000, 100_000
CHARACTER_BITS = 21


class PieceEncoder:
    """Piece ids of texts.  The ids of each word are kept; the store starts anew when it holds ``most`` words."""

    def __init__(self, model: bytes, most: int = 500_000) -> None:
        self.library = library = SentencePieceProcessor(model_proto=model)
        self.most = most
        self.known: dict[str, bytes] = {}
        self.first_byte = library.piece_to_id("<0x00>")
        ids = [i for i in range(library.get_piece_size()) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        ids.sort(key=lambda i: (-library.get_score(i), i))
        pieces = {library.id_to_piece(i): rank for rank, i in enumerate(ids)}
        self.none, self.longest = len(pieces), max(map(len, pieces))
        self.ids = np.array([*ids, -1], np.int32)

        # The table of pieces, one row per beginning of a piece: (shorter beginning, next character) and the rank if it is a whole piece.
        beginnings = sorted({piece[:n] for piece in pieces for n in range(1, len(piece) + 1)})
        number = {"": 0, **{b: n for n, b in enumerate(beginnings, 1)}}
        keys = np.array([(number[b[:-1]] << CHARACTER_BITS) + ord(b[-1]) for b in beginnings])
        order = np.argsort(keys)
        self.keys, self.numbers = np.append(keys[order], np.iinfo(np.int64).max), order + 1
        self.ranks = np.array([self.none, *(pieces.get(b, self.none) for b in beginnings)], np.int32)

        joining = "".join(map(re.escape, sorted(set().union(*(p for p in pieces if len(p) > 1)) - {SPACE})))
        self.word = re.compile(f"{SPACE}*[{joining}]+|{SPACE}+|[^{SPACE}{joining}]{{1,3}}")

    def lattice(self, letters: np.ndarray) -> np.ndarray:
        """For words of one length, given as rows of characters: the rank of the piece at each (word, start, size), or ``none``."""
        count, length = letters.shape
        most = min(length, self.longest)
        ranks = np.full((count, length, most + 2), self.none, np.int32)
        word, start = (places.ravel() for places in np.indices(letters.shape))
        beginning = np.zeros(letters.size, np.int64)
        for size in range(1, most + 1):
            inside = start + size <= length
            word, start, beginning = word[inside], start[inside], beginning[inside]
            wanted = (beginning << CHARACTER_BITS) + letters[word, start + size - 1]
            place = np.searchsorted(self.keys, wanted)
            found = self.keys[place] == wanted
            word, start, beginning = word[found], start[found], self.numbers[place[found]]
            ranks[word, start, size] = self.ranks[beginning]
        return ranks

    def paths(self, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Join the neighbours whose piece ranks first, leftmost of equals, until none is left to join.

        Gives the words with equally many pieces together: their rows, where their pieces start, and the ids (-1: no piece).
        """
        count, length, sizes = ranks.shape
        rows, cuts = np.arange(count), np.tile(np.arange(length + 1), (count, 1))

        def rank(step: int) -> np.ndarray:
            return ranks[rows[:, None], cuts[:, :-step], np.minimum(cuts[:, step:] - cuts[:, :-step], sizes - 1)]

        while len(rows):
            joined = rank(2) if cuts.shape[1] > 2 else np.full((len(rows), 1), self.none)
            best = joined.argmin(axis=1)
            more = joined[np.arange(len(rows)), best] < self.none
            yield rows[~more], cuts[~more, :-1], self.ids[rank(1)[~more]]
            kept = np.arange(cuts.shape[1]) != best[more, None] + 1
            rows, cuts = rows[more], cuts[more][kept].reshape(-1, cuts.shape[1] - 1)

    def _learn(self, words: list[str]) -> None:
        """Add the ids of words of one length."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.int64)
        for rows, starts, ids in self.paths(self.lattice(letters)):
            data, width = ids.tobytes(), ids.shape[1] * 4
            self.known.update((words[row], data[n * width : (n + 1) * width]) for n, row in enumerate(rows.tolist()))
            for n in np.flatnonzero((ids < 0).any(axis=1)).tolist():
                word = words[rows[n]]
                spelled = [[i] if i >= 0 else [self.first_byte + b for b in word[at].encode()] for i, at in zip(ids[n].tolist(), starts[n].tolist())]
                self.known[word] = np.array(sum(spelled, []), np.int32).tobytes()

    def _learn_long(self, word: str) -> None:
        # The library puts a space before every text; a line end keeps it apart from a word without one.
        ids = self.library.encode(word[1:]) if word[0] == SPACE else self.library.encode("\n" + word)[2:]
        self.known[word] = np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; none for an empty one."""
        words = [self.word.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = set().union(*words) - self.known.keys()
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = set().union(*words)
        by_length: dict[int, list[str]] = {}
        for word in new:
            by_length.setdefault(len(word), []).append(word)
        for length, alike in by_length.items():
            if length > LONGEST_WORD:
                for word in alike:
                    self._learn_long(word)
            else:
                step = WORD_PORTION // length
                for n in range(0, len(alike), step):
                    self._learn(alike[n : n + step])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in words]

    @cached_property
    def spelled(self) -> pa.Array:
        """The bytes that each id stands for; none for control pieces."""
        library = self.library
        spelled = [
            b"" if library.is_control(i) or library.is_unknown(i)
            else bytes([int(piece[3:5], 16)]) if library.is_byte(i)
            else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(library.id_to_piece, range(library.get_piece_size())))
        ]
        return pa.array(spelled, pa.binary())

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The text of each list of ids in UTF-8, without the space that is put before every text."""
        pieces = self.spelled.take(pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
        places = np.append(0, np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False), dtype=np.int64))
        ends = places[np.cumsum([0, *map(len, ids)])].tolist()
        data = pieces.buffers()[2].to_pybytes() if len(pieces) else b""
        return [data[start + 1 : end] for start, end in zip(ends, ends[1:])]


def encoder(shared: dict) -> PieceEncoder:
    """The encoder of a broadcast ``model``, kept there between the tasks of a Python worker."""
    if "encoder" not in shared:
        shared["encoder"] = PieceEncoder(shared["model"])
    return shared["encoder"]


def encode(texts: DataFrame, model: bytes, text_col: str = "text", with_check: bool = False) -> DataFrame:
    """Every row of ``texts`` with the ``piece_ids`` of its whole text instead of the text; none for null and empty texts.

    On request, ``decoded_crc32`` is the CRC-32 of the text that the ids decode to.
    """

    kept = [c for c in texts.columns if c not in (text_col, "piece_ids", "decoded_crc32")]
    schema = T.StructType([T.StructField(c, texts.schema[c].dataType) for c in kept]).add("piece_ids", T.ArrayType(T.IntegerType()))
    if with_check:
        schema = schema.add("decoded_crc32", T.LongType())

    shared = texts.sparkSession.sparkContext.broadcast({"model": model})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(len(kept))), 0).to_numpy(zero_copy_only=False)
            portion = np.cumsum(lengths, dtype=np.int64) // TEXT_PORTION
            cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                *others, some = batch.slice(start, end - start).columns
                ids = own.encode([text or "" for text in some.to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                columns = [*others, pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))]
                if with_check:
                    columns.append(pa.array(map(zlib.crc32, own.decode(ids)), pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return texts.select(*kept, F.col(text_col)).mapInArrow(run, schema)


def decode(coded: DataFrame, model: bytes, ids_col: str = "piece_ids") -> DataFrame:
    """Every row of ``coded`` with the ``text`` that its ids stand for; control pieces and null give nothing."""

    shared = coded.sparkSession.sparkContext.broadcast({"model": model})

    @F.pandas_udf("string")
    def text_of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(shared.value)
        for part in parts:
            ids = [np.empty(0, np.int32) if i is None else np.asarray(i, np.int32) for i in part]
            yield pd.Series([text.decode(errors="replace") for text in own.decode(ids)], dtype=object)

    return coded.withColumn("text", text_of(ids_col))
