"""Align the tokens of two tokenizers over the same texts.

Both cut a text into byte ranges.  The offsets where a token of each ends are found by
intersecting the lists of all ends; in order, they slice the two lists of ids into groups
that cover the same bytes.  The last tokens of a group end together, which links them.

Texts are handled in parts that neither tokenizer joins across, and most parts repeat,
so the groups of each part are kept.  Many parts are aligned and looked up at once, as
columns, so that little is done for each id by itself.  How often two ids are linked in all texts is
counted with Spark.  It is looked up again for each portion of documents, which needs the
counts of the pairs in that portion only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from sentencepiece import SentencePieceProcessor

from exposure.llm.byte_pairs import CUTS, ByteTokenizer, runs_of_words
from exposure.llm.packing import portions
from exposure.llm.storage import stored

SPACE = "▁"
ID_BITS = 32
# What is kept of each part: its numbers of ids, its groups as text with a semicolon behind each, and its linked pairs.
PARTS = pa.schema({"n_a": pa.int64(), "n_b": pa.int64(), "groups": pa.large_binary(), "links": pa.large_list(pa.int64())})
NOTHING = pa.scalar(b"", pa.large_binary())


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """The offsets where a token of each list ends, in order."""
    return np.intersect1d(ends_a, ends_b, assume_unique=True)


def groups(ends_a: list[int], ends_b: list[int]) -> list[tuple[slice, slice]]:
    """Slices of two token lists between the offsets where a token of each ends."""
    shared = shared_ends(ends_a, ends_b)
    cuts_a, cuts_b = ([0, *np.searchsorted(ends, shared, "right").tolist()] for ends in (ends_a, ends_b))
    return list(zip(map(slice, cuts_a, cuts_a[1:]), map(slice, cuts_b, cuts_b[1:])))


class Aligner:
    """Groups of byte-pair ids and SentencePiece ids over texts that start with a space."""

    def __init__(self, ranks: bytes, model: bytes, most: int = 150_000) -> None:
        self.bytes, self.pieces, self.most = ByteTokenizer(ranks), SentencePieceProcessor(model_proto=model), most
        library = self.pieces
        self.spelled = [
            b"" if library.is_control(i) or library.is_unknown(i)
            else bytes([int(piece[3:5], 16)]) if library.is_byte(i)
            else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(library.id_to_piece, range(library.get_piece_size())))
        ]
        if any(b" " in spelled.lstrip(b" ") or b"\n" in spelled[1:] for spelled in self.spelled):
            raise ValueError("the pieces must have spaces only at their start and no line ends, as texts are cut there")
        self.sizes = np.array(list(map(len, self.spelled)), np.int64)
        # Every id as text twice: with the mark between ids, and with the one behind the last id of its kind in a group.
        kinds = (len(self.bytes.sizes), "|"), (len(self.sizes), ";")
        self.written = pa.array([f"{i}{mark}".encode() for count, last in kinds for i in range(count) for mark in (",", last)], pa.large_binary())
        # The row of each part in the store; -1 stands for a part that a tokenizer changes.
        self.known: dict[str, int] = {}
        self.store = PARTS.empty_table()

    def _encode(self, parts: list[str]) -> Iterator[tuple[list[str], np.ndarray, list[int]]]:
        """New parts with both kinds of ids, encoded as one text.  Parts that a tokenizer changes are found by trying ever fewer parts."""
        text = "".join(parts)
        # The model puts a space in front by itself, as a piece of its own before a line end.
        b = self.pieces.encode(text[1:]) if text[0] == " " else self.pieces.encode(text)[1:]
        if b"".join(map(self.spelled.__getitem__, b)) == text.encode():
            yield parts, self.bytes.encode(text), b
        elif len(parts) == 1:
            self.known[text] = -1
        else:
            yield from self._encode(parts[: len(parts) // 2])
            yield from self._encode(parts[len(parts) // 2 :])

    def _learn(self, words: Iterable[str]) -> None:
        """Add new parts to the store."""
        encoded = []
        for run in runs_of_words(words):
            encoded += self._encode(run)
            # Those that are encoded alone wait for the next run, as each call costs much for a few ids.
            if len(run) > 1:
                self._keep(encoded)
                encoded = []
        self._keep(encoded)

    def _keep(self, encoded: list[tuple[list[str], np.ndarray, list[int]]]) -> None:
        """Align encoded parts, as if they followed each other in one text, and store them."""
        if not encoded:
            return
        parts = [part for own, _, _ in encoded for part in own]
        a, b = (np.concatenate([np.asarray(ids, np.int64) for ids in side]) for side in list(zip(*encoded))[1:])
        ends_a, ends_b = self.bytes.sizes[a].cumsum(), self.sizes[b].cumsum()
        shared, ends = shared_ends(ends_a, ends_b), np.append(ends_a, ends_b)
        group = np.searchsorted(shared, ends)
        last = shared[group] == ends
        links = (a[last[: len(a)]] << ID_BITS) + b[last[len(a) :]]
        # Sorted by group, the ids keep their order, with those of the byte pairs first.
        order = np.argsort(group, kind="stable")
        written = self.written.take(pa.array((2 * np.append(a, b + len(self.bytes.sizes)) + last)[order]))
        # A part ends where both tokenizers do, so it has whole groups.
        part_ends = np.cumsum([len(part.encode()) for part in parts])
        after_a, after_b, after = (np.append(0, np.searchsorted(own, part_ends) + 1) for own in (ends_a, ends_b, shared))
        columns = [
            np.diff(after_a),
            np.diff(after_b),
            pc.binary_join(pa.LargeListArray.from_arrays(after_a + after_b, written), NOTHING),
            pa.LargeListArray.from_arrays(after, links),
        ]
        self.known.update(zip(parts, range(self.store.num_rows, self.store.num_rows + len(parts))))
        self.store = pa.concat_tables([self.store, pa.table(columns, schema=PARTS)])

    def align(self, texts: list[str]) -> list[pa.Array]:
        """For each text the numbers of ids and groups, the digest of its groups, and its linked pairs.

        Empty texts and those that a tokenizer changes have no parts.
        """
        cut = [CUTS.split(" " + text) if text else [] for text in texts]
        new = set().union(*cut) - self.known.keys()
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            self.store = PARTS.empty_table()
            new = set().union(*cut)
        self._learn(new)
        self.store = self.store.combine_chunks()
        rows = [np.fromiter(map(self.known.__getitem__, own), np.int64, len(own)) for own in cut]
        rows = [own if (own >= 0).all() else own[:0] for own in rows]
        ends = np.cumsum([0, *map(len, rows)])
        n_a, n_b, written, links = (column.combine_chunks() for column in self.store.take(pa.array(np.concatenate(rows))).columns)

        def until(numbers: pa.Array) -> np.ndarray:
            """The sum of the parts' numbers up to the end of each text."""
            return np.append(0, np.cumsum(numbers.to_numpy()))[ends]

        joined = pc.binary_join(pa.LargeListArray.from_arrays(ends, written), NOTHING).to_pylist()
        digests = [hashlib.sha256(memoryview(own)[:-1]).hexdigest() if own else "" for own in joined]
        places = until(pc.list_value_length(links))
        linked = pa.ListArray.from_arrays(places.astype(np.int32), links.flatten())
        return [*(pa.array(np.diff(p)) for p in (until(n_a), until(n_b), places)), pa.array(digests, pa.string()), linked]


def aligned(texts: DataFrame, ranks: bytes, model: bytes, id_col: str, text_col: str) -> DataFrame:
    """Groups and linked id pairs of every document, and the ``portion`` of documents that it belongs to."""
    shared = texts.sparkSession.sparkContext.broadcast({"ranks": ranks, "model": model})
    schema = T.StructType([T.StructField("id", texts.schema[id_col].dataType)])
    for name in ("portion", "n_a", "n_b", "n_groups"):
        schema.add(name, T.LongType())
    schema.add("groups_sha256", T.StringType()).add("links", T.ArrayType(T.LongType()))
    types = [to_arrow_type(field.dataType) for field in schema]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process keeps the broadcast value, so the tasks it runs share the parts aligned so far.
        if "aligner" not in shared.value:
            shared.value["aligner"] = Aligner(shared.value["ranks"], shared.value["model"])
        portion = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in portions(batch):
                documents, own = zip(*rows)
                found = [pa.array(documents, types[0]), pa.array([portion] * len(rows)), *shared.value["aligner"].align(list(own))]
                yield pa.RecordBatch.from_arrays([column.cast(kind) for column, kind in zip(found, types)], schema.names)
                portion += 1

    return texts.select(F.col(id_col), F.col(text_col)).mapInArrow(align, schema)


def align_tokens(texts: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the ids of a byte-pair tokenizer (a) and a SentencePiece model (b) line up in every text.

    ``ranks`` and ``model`` are the contents of their files.  A space is put in front of each text, as
    the model does.  Returns for every row its id, the numbers of ids ``n_a`` and ``n_b``, of groups that cover the
    same bytes (``n_groups``) and of links between ids that end together (``n_links``), and
    ``groups_sha256``, the digest of all groups written as ``a1,a2|b1;a3|b2,b3``.  ``n_best`` counts the
    links whose pair of ids is linked most often, in all texts, of all pairs with this b id, and ``count_sum`` adds
    up how often the pairs of its links are linked in all texts.  Null and empty texts, and those that a tokenizer
    changes, have no ids: zeros and an empty digest.
    """
    rows = stored(aligned(texts, ranks, model, id_col, text_col))
    pairs = stored(rows.select("portion", F.explode("links").alias("pair")).groupBy("portion", "pair").agg(F.count("*").alias("links")))
    counts = stored(pairs.groupBy("pair").agg(F.sum("links").alias("count")))
    b_id = F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1)).alias("b_id")
    highest = counts.groupBy(b_id).agg(F.max("count").alias("highest"))
    rated = counts.withColumn("b_id", b_id).join(highest, "b_id").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = pairs.select("portion", "pair").join(rated, "pair")
    schema = T.StructType([f for f in rows.schema if f.name not in ("portion", "links")]).add("n_best", T.LongType()).add("count_sum", T.LongType())

    def total(documents: pa.Table, table: pa.Table) -> pa.Table:
        """Add up the counts of each document's links, found in the sorted table of the portion's pairs."""
        table = table.sort_by("pair")
        links = documents["links"].combine_chunks()
        lengths = np.array([len(own) for own in links], np.int64) if len(links) else np.empty(0, np.int64)
        place = np.searchsorted(table["pair"].to_numpy(), links.flatten().to_numpy())
        ends = np.cumsum(np.append(0, lengths))
        sums = [np.append(0, np.cumsum(table[name].to_numpy().astype(np.int64)[place]))[ends] for name in ("best", "count")]
        kept = documents.drop_columns(["portion", "links"])
        return pa.Table.from_arrays([*kept.columns, *(pa.array(np.diff(s)) for s in sums)], schema.names)

    found = rows.groupBy("portion").cogroup(known.groupBy("portion")).applyInArrow(total, schema)
    return found.select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
