"""Turn raw documents into token ids for training, in five stages.

Each stage takes the documents that the one before it kept, and its result is
stored as Parquet before the next one starts, so a failed run loses one stage
at most. ``run`` applies them all; ``STAGES`` names them for callers that
store the results themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm import personal_data, quality_votes, sentencepiece_codec, simhash, source_mix
from closingbell.session import checkpoint_root, scratch_path
from closingbell.sources.tables import read_table


def keep_good(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_votes.good_documents(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(documents)


def mask_personal_data(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    text = documents.withColumn("text", personal_data.masked(F.col("text")))
    return text.withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents so that each source gives its share of words."""
    checkpoint_root(spark)
    size = source_mix.word_count(F.col("text")).alias("size")
    plan = source_mix.plan_mix(documents.select("doc_id", "source", size).checkpoint())
    rows = documents.select(F.struct("*").alias("row"), "doc_id", "source", size)
    return (source_mix.mixed(rows, plan).filter("copies > 0")
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*"))


def encode(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the texts, and whether they decode to the same text again."""
    texts = documents.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    return (sentencepiece_codec.tokenized(texts, sentencepiece_codec.read_model())
            .select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids",
                    (F.col("decoded") == F.col("text")).alias("same_text")))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    documents, folder = read_table(spark, data_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name.replace(" ", "_"))
        stage(spark, documents, data_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
