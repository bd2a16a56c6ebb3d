"""Spelling variants, against brute force.  All words here are made up."""

import random
import re
from collections import Counter

import pytest

from exposure.llm import spelling
from exposure.llm.spelling import WordIndex, spelling_variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plainly(texts, shortest=7, least=2, ratio=10):
    """The same result by comparing all words with all."""
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or "")))
    n = {w: c for w, c in counts.items() if len(w) >= shortest and c >= least}
    close = {w: sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: next((v for v in close[w][:1] if n[v] >= ratio * n[w]), None) for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(close[w]), n.get(form[w])) for w in n}


def made_up_texts(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice(["an", "é", "st", "ÿo", "b", "er"]) for _ in range(rng.randint(3, 7))) for _ in range(60)]
    texts = [None, "", " ", "ÀÉÎÕÜ× word", " ".join("xy" * n for n in (50_000, 31, 32, 33)), "xy" * 49_999 + "x " + "xy" * 32 + "x " + "xy" * 30 + "xxy", "one-two\x00three"]
    for _ in range(150):
        own = [rng.choice(words[: rng.choice([3, 60])]) for _ in range(30)]
        at = rng.randrange(30)
        cut = rng.randrange(len(own[at]))
        own[at] = own[at][:cut] + rng.choice(["", "n", "é"]) + own[at][cut + rng.randint(0, 1) :]
        texts.append(" ".join(w.upper() if w.isascii() and rng.random() < 0.2 else w for w in own))
    return texts * 2


@pytest.mark.parametrize("block", [15_000, 40])
def test_variants_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    texts = made_up_texts(block)
    rows = spark.createDataFrame([(t, "own") for t in texts], "text string, word string")
    found = [tuple(r) for r in spelling_variants(rows).collect()]
    want = plainly(texts)
    assert len(found) == len(want) and set(found) == want
    assert sum(form is not None for _, form, *_ in want) > 20


def test_forms_are_followed_to_the_last(spark):
    texts = ["abcdefgh " * 300, "abcdefg " * 20, "abcdefx " * 2, "abcdefg1abcdefgh"]
    found = {r.word: (r.form, r.root) for r in spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert found == {"abcdefgh": (None, "abcdefgh"), "abcdefg": ("abcdefgh", "abcdefgh"), "abcdefx": ("abcdefg", "abcdefgh")}


def test_no_texts_have_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_index_finds_all_words_with_an_equal_half():
    rng = random.Random(3)
    for _ in range(50):
        words = list({"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(50)})
        forwards = set(zip(*(x.tolist() for x in WordIndex(words).near())))
        backwards = set(zip(*(x.tolist() for x in WordIndex([w[::-1] for w in words]).near())))
        assert forwards | backwards == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if near(a, b)}
