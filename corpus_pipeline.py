"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and its result is written
before the next one reads it, so a lost executor or a restart never repeats more
than one stage.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.llm.language import UNDETERMINED, language_of, learn_profiles
from exposure.llm.packing import pack
from exposure.llm.personal_data import without_personal_data
from exposure.llm.quality import learn_quality, quality_of
from exposure.llm.queries import word_tokenizer
from exposure.llm.simhash import without_near_duplicates
from exposure.llm.storage import read_table, stored

# Texts in a learned language agree with its profile at 0.4 or more, even very short or shouted ones.
LEAST_AGREEMENT = 0.2
LEAST_QUALITY = 0.3


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that the documents name; fill in missing languages."""
    found = docs.select(F.struct("*").alias("row"), language_of(F.col("text"), learn_profiles(docs, "text", "lang")).alias("found"))
    kept = found.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= LEAST_AGREEMENT))
    return kept.select(F.col("row").withField("lang", F.coalesce("row.lang", "found.lang")).alias("row")).select("row.*")


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the limit of the quality classifier."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"), "doc_id", "text", "quality")
    scored = docs.select(F.struct("*").alias("row"), quality_of(F.col("text"), model).alias("score"))
    return scored.where(F.col("score") >= LEAST_QUALITY).select("row.*")


def once_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs, "doc_id", "text", words=4, max_bits=4)


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    clean = without_personal_data(docs, "text")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut and packed into training sequences."""
    return pack(docs, word_tokenizer(), "doc_id", "text", size=2048, with_ids=True)


STAGES = [
    ("language", in_known_language),
    ("quality", of_good_quality),
    ("near duplicates", once_each),
    ("personal data", redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
