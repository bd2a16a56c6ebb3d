"""The corpus pipeline, and columns of the input that share names with the operators' own.  All texts are made up."""

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

pytest.importorskip("tokenizers")

import corpus_pipeline
from exposure.llm.html_text import extract_main_text
from exposure.llm.resharding import reshard
from exposure.llm.storage import stored

NAMES = "_score _order _row _found _old _to _first _place _block _file _host _path _kept pii_row pii_forms pii_found pii_tokens pii_spans row number size id host path found score".split()


def corpus(spark, folder):
    """Documents in two languages, some without words, some poor, some repeated, with more columns than they need."""
    rng, rows = np.random.default_rng(1), []
    words = {"en": "the cat and this dog with that house near water".split(), "de": "der hund und die katze auf einem dach mit ihm".split()}
    for i in range(120):
        lang = "en" if i % 2 else "de"
        text = " ".join(rng.choice(words[lang], 80)) + f". Write to user{i}@mail.example.com."
        rows.append((i, text, lang if i % 5 else None, "s", len(text), 1))
    rows += [(200, rows[3][1], "en", "s", 9, 1), (201, None, "en", "s", 0, 1), (202, " 12 ", None, "s", 4, 1)]
    rows += [(300 + i, "BUY!!! NOW!!! " * (i + 5), "en", "s", 9, 0) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, quality int")
    table.select("doc_id", "quality").write.parquet(f"{folder}/labels.parquet")
    own = {name: F.concat(F.lit(name), F.col("doc_id")) for name in NAMES}
    table.drop("quality").withColumns(own).write.parquet(f"{folder}/documents.parquet")


def test_pipeline_keeps_good_documents_and_their_columns(spark, tmp_path):
    corpus(spark, str(tmp_path))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)))
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
        assert all(r[name] == f"{name}{r.doc_id}" for r in docs.collect() for name in NAMES)
    kept = {r.doc_id: r for r in docs.collect()}
    assert kept.keys() == set(range(120))
    assert all("[EMAIL]" in r.text and r.n_chars == len(r.text) and r.lang == ("en" if i % 2 else "de") for i, r in kept.items())
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(120))


def test_resharding_and_page_text_keep_all_columns(spark):
    rows = spark.range(50).withColumns({name: F.concat(F.lit(name), F.col("id")) for name in NAMES if name != "id"})
    found = reshard(rows, F.col("id") % 3, F.length("size"), F.col("number"), 4).collect()
    pages = extract_main_text(rows.withColumns({"url": F.lit("//a/"), "html": F.lit("<p>Some text.")})).collect()
    assert len(found) == len(pages) == 50 and {r.main_text for r in pages} == {"Some text."}
    assert all(r[name] == f"{name}{r.id}" for r in found + pages for name in NAMES if name != "id")


def test_operators_run_where_the_package_is_not_installed(tmp_path):
    """Executors get the functions with the job: here the package is only on the driver's own path, and workers start elsewhere."""
    script = f"""
import os, sys
sys.path.insert(0, {os.getcwd()!r})
from exposure.session import local_session
from exposure.llm import queries
spark = local_session(2, 2)
spark.createDataFrame([(1, "a b", "en"), (2, None, None)], "doc_id long, text string, lang string").write.parquet("t/documents.parquet")
for query in (queries.sentence_pieces, queries.token_alignment, queries.whole_documents_packed, queries.packed_documents, queries.near_duplicate_documents):
    assert query(spark, "t").count() >= 2
"""
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p.endswith("site-packages"))}
    subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=clean, check=True, timeout=300)
