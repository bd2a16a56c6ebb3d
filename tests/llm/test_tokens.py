"""Packing of whole documents and alignment of tokenizers, against the tokenizer libraries and brute force.  All texts are made up."""

import hashlib
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest

tokenizers = pytest.importorskip("tokenizers")
sentencepiece = pytest.importorskip("sentencepiece")

from exposure.llm import packing
from exposure.llm.alignment import Aligner, align_tokens, groups
from exposure.llm.best_fit import find_places, pack_whole, place_table, plan
from exposure.llm.queries import token_alignment, tokenizer_file, whole_documents_packed

ODD = [None, "", " ", "word", "  two  spaces ", "\nline\n\nends\n", "é😀 ẞ\x1c\x85\xa0.", "<|endoftext|> and <s>", "a▁b", "x" * 20_000, "a b\n" * 9_000, "it's 12.5%!"]


def library(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up(seed, count=300):
    rng = random.Random(seed)
    bits = [" ", " ", "\n", "  ", "\t", "The", "and", "thonst", "é", ".", "?!", "'s", "7", "<|endoftext|>", "ß", "\xa0", "👍"]
    return ["".join(rng.choice(bits) for _ in range(rng.randint(1, 30))) for _ in range(count)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "own") for i, t in enumerate(texts)], "doc_id long, text string, length int, task string")


def test_packing_keeps_documents_whole(spark):
    texts = [*ODD, *made_up(1), *["some words here " * n for n in range(0, 900, 3)]]
    rows = pack_whole(table(spark, texts), tokenizer_file("byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256}, size=512, with_ids=True).collect()
    tokenizer = tokenizers.Tokenizer.from_file(library("byte_bpe_50k.json"))
    documents, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        own = documents.setdefault(r.doc_id, [])
        assert r.start == len(own) and r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        assert r.length == 512 or r.piece == 0
        own += r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert documents == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(length for _, length in own[:n]) for n in range(len(own))]
        assert sum(length for _, length in own) <= 512
    assert len(sequences) <= -(-sum(map(len, documents.values())) // 512) + 1


def test_packing_odd_tables(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    assert pack_whole(table(spark, []), ranks).count() == 0
    repeated = pack_whole(table(spark, ["a"] * 3).selectExpr("cast(null as long) doc_id", "text"), ranks).collect()
    assert sorted((r.doc_id, r.sequence_id, r.offset) for r in repeated) == [(None, 0, 0), (None, 0, 2), (None, 0, 4)]


@pytest.mark.parametrize("lengths", [{}, {1: 10**12}, {16: 3}, {9: 60, 5: 60, 4: 60, 3: 120}, {n: n * 1000 for n in range(1, 17)}])
def test_every_piece_gets_a_place_of_its_own(lengths):
    counts = np.zeros(17, np.int64)
    for length, number in lengths.items():
        counts[length] = number
    chosen = plan(counts)
    held = Counter()
    for configuration, copies in chosen:
        assert sum(length * each for length, each in configuration) <= 16
        held.update({length: each * copies for length, each in configuration})
    assert held == Counter(lengths)
    places, used = place_table(chosen, 16), set()
    for length, number in lengths.items():
        rank = np.arange(min(number, 500))
        for sequence, offset in zip(*find_places(places, np.full(len(rank), length), rank)):
            own = {(int(sequence), int(offset) + i) for i in range(length)}
            assert offset + length <= 16 and not own & used
            used |= own


def test_configurations_beat_best_fit():
    # 1030, 515 and 503 fill a sequence, and so nearly do 520, 520, 503 and 503; longest first puts 520 beside 1030 and wastes the rest.
    counts = np.zeros(2049, np.int64)
    counts[[1030, 520, 515]], counts[503] = 6000, 12000
    assert sum(copies for _, copies in plan(counts)) < 9300


def test_groups_are_cut_where_both_end():
    assert groups([1, 3, 6], [3, 4, 6]) == [(slice(0, 2), slice(0, 1)), (slice(2, 3), slice(1, 3))]
    assert groups([], []) == []


def plainly(texts):
    """The result of ``align_tokens`` from the libraries' ids of whole texts."""
    a_library = tokenizers.Tokenizer.from_file(library("byte_bpe_50k.json"))
    a_library.encode_special_tokens = True
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in letters} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in letters)}
    b_library = sentencepiece.SentencePieceProcessor(model_file=library("piece_bpe_32k.model"))
    found, counts = [], Counter()
    for text in texts:
        a = a_library.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_library.encode(text or "")
        spelled_a = [bytes(byte[c] for c in a_library.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(p[3:5], 16)]) if b_library.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_library.id_to_piece(i)]]
        if not text or not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            found.append(([], [], ""))
            continue
        links, written, x, y, end_a, end_b, i, j = [], [], [], [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if end_a <= end_b:
                end_a, i = end_a + len(spelled_a[i]), i + 1
                x.append(a[i - 1])
            else:
                end_b, j = end_b + len(spelled_b[j]), j + 1
                y.append(b[j - 1])
            if end_a == end_b:
                links.append((x[-1], y[-1]))
                written.append(",".join(map(str, x)) + "|" + ",".join(map(str, y)))
                x, y = [], []
        counts.update(links)
        found.append((a, b, ";".join(written), links))
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    for a, b, written, *links in found:
        links = links[0] if links else []
        best = sum(counts[pair] == highest[pair[1]] for pair in links)
        yield len(a), len(b), len(links), len(links), best, sum(counts[pair] for pair in links), hashlib.sha256(written.encode()).hexdigest() if a else ""


def test_alignment_matches_the_libraries(spark, monkeypatch):
    monkeypatch.setattr(packing.portions, "__defaults__", (7, 4_000_000))
    texts = [*ODD, *made_up(2)]
    ranks, model = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    found = {r[0]: tuple(r)[1:] for r in align_tokens(table(spark, texts), ranks, model).collect()}
    for i, want in enumerate(plainly(texts)):
        assert found[i] == want, texts[i]


def test_aligning_new_words_costs_little_more_than_their_ids():
    rng = random.Random(3)
    words = list({" " + "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 12))) for _ in range(12_000)})
    aligner = Aligner(tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))

    def seconds(action):
        def once():
            start = time.process_time()
            action()
            return time.process_time() - start

        return min(once() for _ in range(5))

    text = "".join(words)
    assert seconds(lambda: aligner._learn(words)) < 2.5 * seconds(lambda: (aligner.bytes.encode(text), aligner.pieces.encode(text)))


def test_queries_on_empty_and_repeated_rows(spark, tmp_path):
    for name, texts in (("empty", []), ("repeated", ["a b"] * 3 + [None])):
        table(spark, texts).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert whole_documents_packed(spark, f"{tmp_path}/{name}").count() == len(texts)
        rows = token_alignment(spark, f"{tmp_path}/{name}").collect()
        assert sorted(r.count_sum for r in rows) == [0, 6, 6, 6][: len(texts)]
