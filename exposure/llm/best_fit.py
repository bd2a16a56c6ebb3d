"""Pack tokenized documents into few sequences, cutting only those that are longer than a sequence.

Only the number of pieces of each length matters for the packing, and there are at most
as many lengths as a sequence has tokens.  So the plan is made from this histogram, at
the same cost for any number of documents.  It is a set of configurations (which lengths share a
sequence) and how often each is used:

* A linear program asks for the fewest configurations that hold all pieces.  Multiplicative
  weights solve it roughly: lengths that lag behind the others gain in price, and a
  knapsack by dynamic programming finds the configuration of the highest price.
* The counts are rounded down, and best fit in order of falling length packs what is left.

Pieces are then numbered within their length, and the plan says where each number goes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from exposure.llm.byte_pairs import ByteTokenizer
from exposure.llm.packing import portions
from exposure.llm.storage import stored

END_OF_DOCUMENT = 0
RANK_BITS = 48

# Lengths that share a sequence, each with how many pieces of it there are.
Configuration = tuple[tuple[int, int], ...]


def best_configuration(price: np.ndarray) -> Configuration:
    """The lengths with the highest total price that fit into ``len(price) - 1`` tokens; ``price[n]`` is that of length n."""
    size = len(price) - 1
    best, last = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        value = price[1 : room + 1] + best[room - 1 :: -1]
        length = int(value.argmax())
        if value[length] > best[room - 1]:
            best[room], last[room] = value[length], length + 1
        else:
            best[room] = best[room - 1]
    chosen, room = defaultdict(int), size
    while room:
        chosen[int(last[room])] += 1
        room -= int(last[room]) or 1
    chosen.pop(0, None)
    return tuple(sorted(chosen.items(), reverse=True))


def fractions(counts: np.ndarray, rounds: int = 400, rate: float = 5.0, share: float = 0.9) -> dict[Configuration, float]:
    """How often to use each configuration, as a rough solution of the linear program.

    Prices start a little above proportion to the lengths, so that long pieces go first and
    short ones are left to fill gaps.  It ends when ``share`` of the tokens are placed or after ``rounds``.
    """
    lengths = np.arange(len(counts))
    tokens = float(lengths @ counts)
    step = 3 * tokens / (len(counts) - 1) / rounds
    placed, used = np.zeros(len(counts)), defaultdict(float)
    for _ in range(rounds):
        done = float(placed @ lengths) / tokens if tokens else 1.0
        if done > share:
            break
        open_ = placed < counts
        ahead = np.divide(placed, counts, out=np.ones(len(counts)), where=counts > 0) - done
        found = best_configuration(np.where(open_, (lengths / len(counts)) ** 1.1 * np.exp(-rate * ahead), -1.0))
        own, each = np.array(found).T
        times = min(step, ((counts[own] - placed[own]) / each).min())
        used[found] += times
        placed[own] = np.minimum(placed[own] + times * each, counts[own])
        # Sums of fractions may miss the count by a rounding error.
        placed[own] = np.where(counts[own] - placed[own] < 1e-6, counts[own], placed[own])
    return used


def best_fit(counts: np.ndarray) -> list[tuple[Configuration, int]]:
    """Longest pieces first, each into the fullest sequence that has room; alike sequences are handled together."""
    size = len(counts) - 1
    groups: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    has_room = np.zeros(size + 1, bool)
    for length in range(size, 0, -1):
        left = int(counts[length])
        while left:
            fitting = np.flatnonzero(has_room[length:])
            room = length + int(fitting[0]) if len(fitting) else size
            held, copies = groups[room].pop() if len(fitting) else ((), left)
            each = min(room // length, left)
            filled = min(copies, left // each)
            left -= filled * each
            if len(fitting) and copies > filled:
                groups[room].append((held, copies - filled))
            has_room[room] = bool(groups[room])
            room -= length * each
            groups[room].append(((*held, (length, each)), filled))
            has_room[room] = True
    return [group for alike in groups.values() for group in alike]


def plan(counts: np.ndarray) -> list[tuple[Configuration, int]]:
    """Configurations and how often to use each, so that every piece has a place; ``counts[n]`` pieces have length n."""
    left, chosen = counts.copy(), []
    for configuration, times in fractions(counts).items():
        own, each = np.array(configuration).T
        copies = min(int(times), int((left[own] // each).min()))
        if copies:
            left[own] -= copies * each
            chosen.append((configuration, copies))
    return chosen + best_fit(left)


def place_table(chosen: list[tuple[Configuration, int]], size: int) -> np.ndarray:
    """Where the pieces of each length go, in the order of their numbers.

    One column for each run of pieces: its first length and number in one key, the pieces in
    each sequence, the first sequence and the offset there.
    """
    taken, sequence, rows = np.zeros(size + 1, np.int64), 0, []
    for configuration, copies in chosen:
        offset = 0
        for length, each in configuration:
            rows.append(((length << RANK_BITS) + int(taken[length]), each, sequence, offset))
            taken[length] += copies * each
            offset += length * each
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 4).T


def find_places(table: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with the given numbers among those of their lengths."""
    key = (length << RANK_BITS) + rank
    first, each, sequence, offset = table[:, np.searchsorted(table[0], key, side="right") - 1]
    copy, place = np.divmod(key - first, each)
    return sequence + copy, offset + place * length


def pieces(texts: DataFrame, ranks: bytes, special: dict[str, int], id_col: str, text_col: str, size: int, with_ids: bool) -> DataFrame:
    """Every document in pieces of at most ``size`` tokens, numbered by ``rank`` among those of their length and ``task``."""
    shared = texts.sparkSession.sparkContext.broadcast({"ranks": ranks, "special": special})
    kind = texts.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("piece", T.IntegerType())])
    for name in ("start", "length", "ids_crc32", "task", "rank"):
        schema.add(name, T.LongType())
    if with_ids:
        schema.add("ids", T.ArrayType(T.IntegerType()))
    types = [to_arrow_type(field.dataType) for field in schema]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process keeps the broadcast value, so the tasks it runs share the words learned so far.
        if "tokenizer" not in shared.value:
            shared.value["tokenizer"] = ByteTokenizer(shared.value["ranks"], shared.value["special"])
        task, seen = TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in batches:
            for rows in portions(batch):
                found = []
                for (document, _), ids in zip(rows, shared.value["tokenizer"].ids([text for _, text in rows])):
                    ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                    for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
                        own = ids[start:end]
                        found.append((document, number, start, len(own), zlib.crc32(own.tobytes()), task, seen[len(own)]))
                        if with_ids:
                            found[-1] += (own.astype(np.int32),)
                        seen[len(own)] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], schema.names)

    return texts.select(F.col(id_col), F.col(text_col)).mapInArrow(cut, schema)


def pack_whole(
    texts: DataFrame, ranks: bytes, special: dict[str, int] | None = None, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, with_ids: bool = False
) -> DataFrame:
    """Pack all texts into few sequences of at most ``size`` tokens.

    ``ranks`` and ``special`` define the tokenizer, as in ``ByteTokenizer``.  A document's ids end
    with ``END_OF_DOCUMENT``; a null or empty text has that id alone.  Documents longer than a
    sequence are cut into full ones and a first piece with the rest.  Returns one row for
    each piece: the document's id, the number of the ``piece``, its ``start`` and ``length`` in the
    document's ids, their CRC-32, ``sequence_id`` and ``offset`` there, and the ``ids`` on request.
    """
    cut = stored(pieces(texts, ranks, special or {}, id_col, text_col, size, with_ids))
    per_task = stored(cut.groupBy("length", "task").agg(F.count("*").alias("pieces")))
    counts = np.zeros(size + 1, np.int64)
    # At most one row for each length.
    for length, number in per_task.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = number
    places = texts.sparkSession.sparkContext.broadcast(place_table(plan(counts), size))

    earlier = F.sum("pieces").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    before = per_task.select("length", "task", F.coalesce(earlier, F.lit(0)).alias("before"))
    numbered = cut.join(before, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before")).select(cut.columns)
    kept = [name for name in cut.columns if name not in ("task", "rank", "ids")] + ["sequence_id", "offset"] + ["ids"] * with_ids
    schema = T.StructType([T.StructField(name, cut.schema[name].dataType if name in cut.columns else T.LongType()) for name in kept])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            found = dict(zip(("sequence_id", "offset"), map(pa.array, find_places(places.value, length, rank))))
            yield pa.RecordBatch.from_arrays([found[n] if n in found else batch.column(n) for n in kept], kept)

    return numbered.mapInArrow(place, schema).withColumnRenamed("id", id_col)
