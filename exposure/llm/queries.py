"""The operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.llm.alignment import align_tokens
from exposure.llm.best_fit import pack_whole
from exposure.llm.cover_tree import similar_vectors
from exposure.llm.html_text import extract_main_text
from exposure.llm.language import language_of, learn_profiles
from exposure.llm.packing import pack
from exposure.llm.personal_data import FORMS, personal_data
from exposure.llm.quality import learn_quality, quality_of
from exposure.llm.resharding import reshard, rewrite_shards
from exposure.llm.sentence_pieces import encode
from exposure.llm.simhash import near_duplicates
from exposure.llm.storage import new_folder, read_table
from exposure.llm.vector_search import top_k, usable


def id_bucket(id_col: str, buckets: int) -> Column:
    """The CRC-32 of an id's text modulo ``buckets``, which sets rows aside for testing; null counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % buckets


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language and agreement of every document; a quarter of the documents is held out from learning."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = id_bucket("doc_id", 4) == 2
    profiles = learn_profiles(documents.where(~held_out), "text", "lang")
    found = documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and the decision at 0.3; a fifth of the labels is held out from learning."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_bucket("doc_id", 5) == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = learn_quality(documents, labels, "doc_id", "text", "quality")
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of the near copies it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"), "doc_id", "text", words=4, max_bits=4)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document.

    ``base_sha256`` is the digest of the places that the fixed forms give, written
    as ``kind:start:end`` with commas between; ``spans`` lists these and those found by context.
    """
    found = personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), "text")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("pii_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("pii_spans", lambda s: s["kind"].isin(*FORMS))
    return found.select("doc_id", *map(count, FORMS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("pii_spans")).alias("spans"))


def tokenizer_file(name: str) -> bytes:
    """The content of a file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def word_tokenizer() -> str:
    """The word tokenizer's definition, from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, tokenized and packed into sequences of at most 2,048 tokens."""
    return pack(read_table(spark, folder, "documents"), word_tokenizer(), "doc_id", "text", size=2048)


def resharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of 16 hashed shards moved to 24 shards of near equal size in bytes.

    The changed shards are written to the shared work folder with all columns of the
    documents, and the sizes and checksums are those of the texts read back from there.
    A document takes its text's bytes and 8 more.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size, check = F.octet_length(text) + F.lit(8).cast("long"), F.crc32(text.cast("binary"))
    documents = read_table(spark, folder, "documents").withColumn("old_shard", F.pmod(F.xxhash64("doc_id"), F.lit(16)).cast("int"))
    key = F.struct("doc_id", check.alias("text_crc32"), size.alias("size"))
    placed = rewrite_shards(reshard(documents, F.col("old_shard"), size, key, shards=24), "old_shard", new_folder(spark))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", size.alias("size"), check.alias("text_crc32"), law, "shard", "slot", grown)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    found = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"), "url", "html")
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every vector, how many vectors of its label have a cosine of 0.98 or more with it, and whether it stands for its group."""
    found = similar_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label", least=0.98)
    kept = (F.col("id") == F.col("component")).alias("kept")
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), kept)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector, components in 64ths rounded down."""
    vectors = read_table(spark, folder, "embeddings").where(usable(F.col("embedding")))
    steps = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("steps"))
    found = top_k(steps, "vec_id", "steps", F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document and the CRC-32 of the text decoded from them.

    The piece model is in the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return encode(read_table(spark, folder, "documents").select("doc_id", "text"), model, "text", with_check=True)


def whole_documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in as few sequences of at most 2,048 tokens as possible; only longer documents are cut.

    The ids are those of the byte-level tokenizer, whose mark for the end of a text may stand in texts.
    """
    ranks, special = tokenizer_file("byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256}
    return pack_whole(read_table(spark, folder, "documents"), ranks, special, "doc_id", "text", size=2048)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the ids of the byte-level tokenizer and the piece model line up in every document."""
    ranks, model = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    return align_tokens(read_table(spark, folder, "documents"), ranks, model, "doc_id", "text")
