"""Operators on documents, against brute force and on odd rows.  All texts and personal data here are made up."""

import glob
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

pytest.importorskip("tokenizers")

from exposure.llm import resharding
from exposure.llm.language import language_of, learn_profiles
from exposure.llm.packing import Packer, pack
from exposure.llm.personal_data import personal_data, without_personal_data
from exposure.llm.quality import fit_trees, learn_quality, quality_of
from exposure.llm.queries import resharded_documents, word_tokenizer
from exposure.llm.resharding import cheapest_flow, reshard, rewrite_shards
from exposure.llm.simhash import fingerprint, near_duplicates, without_near_duplicates
from exposure.session import work_folder

ODD = [None, "", " \n\t ", "word", "é😀 ẞ", "x" * 50_000, "a b " * 20_000]


def documents(spark, texts, **more):
    rows = [(i, t, *[v[i] for v in more.values()]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {c} string" for c in more))


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [" ".join(f"w{n}" for n in rng.integers(0, 500, 120)) for _ in range(6)]
    texts = [*ODD, *base, *base[:2]]
    for text in base[:3]:
        for at in range(0, 110, 10):
            words = text.split()
            words[at] = "changed"
            texts.append(" ".join(words))
    found = {r.id: r for r in near_duplicates(documents(spark, texts)).collect()}
    prints = [fingerprint(t, 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    assert [found[i].component for i in range(len(texts))] == group
    assert [found[i].fingerprint for i in range(len(texts))] == prints
    kept = without_near_duplicates(documents(spark, texts).withColumn("fingerprint", F.lit("own")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == ["doc_id", "text", "fingerprint"]
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_odd_distances_have_no_middle(spark):
    with pytest.raises(ValueError):
        near_duplicates(documents(spark, ["a"]), max_bits=3)


def test_languages(spark):
    english, german = "the cat and the dog sat on the mat with that hat ", "der hund und die katze sitzen auf dem dach mit ihm "
    docs = documents(spark, [*ODD, english * 3, german * 3], lang=[None] * len(ODD) + ["en", "de"])
    profiles = learn_profiles(docs, "text", "lang")
    found = [tuple(r[0]) for r in docs.orderBy("doc_id").select(language_of(F.col("text"), profiles)).collect()]
    assert [f[0] for f in found[:3]] == ["und"] * 3 and [f[0] for f in found[-2:]] == ["en", "de"]
    assert all(0 <= f[1] <= 1 for f in found)
    untaught = learn_profiles(docs.limit(0), "text", "lang")
    assert {r[0].lang for r in docs.select(language_of(F.col("text"), untaught)).collect()} == {"und"}


def test_copies_of_a_text_count_once_for_its_language(spark):
    rows = [(f"der hund {c} bellt", "de") for c in "abc"] + [(f"the cat {c} purrs", "en") for c in "abc"]
    once = learn_profiles(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", sample=10)
    often = learn_profiles(spark.createDataFrame(rows + rows[:1] * 5000 + rows[3:] * 2000, "text string, lang string"), "text", "lang", sample=10)
    assert often.languages == once.languages == ("de", "en")
    assert often.grams.tolist() == once.grams.tolist() and often.ranks.tolist() == once.ranks.tolist()


def test_quality(spark):
    good, bad = "A plain sentence with several words in it. ", "BUY!! NOW!! CHEAP!! "
    texts = [*ODD, *[good * (i + 1) for i in range(40)], *[bad * (i + 1) for i in range(40)]]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i < len(ODD) + 40)) for i in range(len(ODD), len(texts))] + [(None, 1), (1, None)], "doc_id long, quality int")
    model = learn_quality(docs, labels, "doc_id", "text", "quality")
    scores = [r[0] for r in docs.orderBy("doc_id").select(quality_of(F.col("text"), model)).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert min(scores[len(ODD) : len(ODD) + 40]) > 0.5 > max(scores[len(ODD) + 40 :])
    assert fit_trees(np.empty((0, 3)), np.empty(0)).score(np.zeros((2, 3))).tolist() == [0.5, 0.5]


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


FORMS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, n: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, n: all(int(x) <= 255 for x in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda v, n: 16 <= len(n) <= 19 and luhn(n)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, n: 8 <= len(n) <= 15),
]


def test_personal_data_matches_the_plain_forms(spark):
    rng, parts = np.random.default_rng(3), ["a@b.c", ".", "@", "10.0.0.1", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 123-4567", " ", "-", "0", "7", "😀", "x"]
    texts = [*ODD, *["".join(rng.choice(parts, 12)) for _ in range(300)]]
    for row in personal_data(documents(spark, texts)).collect():
        want = [(k, m.start(), m.end()) for k, p, ok in FORMS for m in re.finditer(p, row.text or "") if ok(m.group(), re.sub("[^0-9]", "", m.group()))]
        assert [tuple(s) for s in row.pii_spans if s.kind != "identifier"] == want, row.text


def test_identifiers_in_the_place_of_known_ones_are_found(spark):
    texts = [f"please write to user{i}@mail.example.com today" for i in range(30)] + ["please write to user-4711-x today", "room 4711-x is free"]
    clean = {r.doc_id: r.text for r in without_personal_data(documents(spark, texts)).collect()}
    assert clean[0] == "please write to [EMAIL] today"
    assert clean[30] == "please write to [IDENTIFIER] today" and clean[31] == texts[31]


def test_packing_is_a_round_trip_without_padding(spark):
    texts = [*ODD, *["some words here " * n for n in range(0, 900, 7)]]
    rows = pack(documents(spark, texts), word_tokenizer(), size=512, with_ids=True).collect()
    sequences = {}
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append(r)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        length = sum(r.length for r in own)
        assert length <= 512 and length & (length - 1) == 0
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(word_tokenizer())
    for i, text in enumerate(texts):
        ids = [x for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start) for x in r.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_few_windows_stay_open():
    packer = Packer(100, most_open=5)
    for i in range(500):
        packer.add(i, np.zeros(60, np.uint32))
        assert packer.counts.sum() <= 5
    packer.finish()
    assert sum(len(ids) for window in packer.closed for _, _, ids in window) == 30_000


def test_few_documents_are_cut():
    packer, lengths = Packer(2048), np.random.default_rng(6).exponential(600, 20_000).astype(int) % 2047 + 1
    for i, n in enumerate(lengths):
        packer.add(i, np.zeros(n, np.uint32))
    packer.finish()
    pieces = np.bincount([i for window in packer.closed for i, _, _ in window])
    assert (pieces > 1).mean() < 0.05


def test_cheapest_flow_moves_only_what_must_move():
    rng = np.random.default_rng(1)
    for _ in range(100):
        old, new = rng.integers(1, 7, 2)
        supply = rng.integers(0, 40, old)
        capacity = np.full(new, supply.sum() // new) + (np.arange(new) < supply.sum() % new)
        flow = cheapest_flow(supply, capacity, 1.0 - np.eye(old, new))
        assert (flow.sum(1) == supply).all() and (flow.sum(0) == capacity).all()
        assert np.trace(flow) == sum(min(a, b) for a, b in zip(supply, capacity))


def test_resharding_evens_out(spark):
    rows = spark.range(3000).select("id", (F.pmod(F.xxhash64("id"), F.lit(90)) + 8).alias("size"), F.lit("own").alias("shard"))
    placed = reshard(rows, F.col("id") % 4, F.col("size"), F.col("id"), 7).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == 3000 and sizes.max() - sizes.min() <= 8
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in placed.groupby("shard"))
    assert reshard(rows.limit(0), F.col("id") % 4, F.col("size"), F.col("id"), 7).count() == 0


def test_large_shards_have_several_files_and_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(resharding, "FILE_BYTES", 5000)
    placed = reshard(spark.range(3000), F.col("id") % 4, F.lit(10), F.col("id"), 3).toPandas()
    assert all(sorted(own["slot"]) == list(range(1000)) for _, own in placed.groupby("shard"))


def test_resharded_documents_are_written_to_their_shards(spark, tmp_path):
    texts = [*ODD[:5], *[f"text {i} " * (i % 50) for i in range(800)]]
    documents(spark, texts, lang=["en"] * len(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    shards = f"{work_folder(spark)}/exposure-llm/*/shard=*"
    before = set(glob.glob(shards))
    rows = {r.doc_id: r for r in resharded_documents(spark, str(tmp_path)).collect()}
    (folder,) = {path.rpartition("/")[0] for path in set(glob.glob(shards)) - before}
    written = spark.read.parquet(folder).collect()
    assert len(written) == len(texts) and all((r.text, r.lang) == (texts[r.doc_id], "en") for r in written)
    assert all((r.shard, r.slot) == (rows[r.doc_id].shard, rows[r.doc_id].slot) for r in written)
    assert all(rows[i].text_crc32 == zlib.crc32((t or "").encode()) for i, t in enumerate(texts))


def test_only_changed_shards_are_written(spark, tmp_path):
    rows = [("a", 0, 0, 0), ("b", 1, 1, 0), ("c", 1, 2, 0), ("d", 0, 0, 1)]
    found = rewrite_shards(spark.createDataFrame(rows, "text string, old int, shard int, slot long"), "old", f"{tmp_path}/new")
    assert sorted(map(tuple, found.collect())) == [(text, shard, slot) for text, _, shard, slot in rows]
    assert {r.text for r in spark.read.parquet(f"{tmp_path}/new").collect()} == {"b", "c"}
