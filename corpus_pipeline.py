"""Turn raw documents into training tokens, stage by stage.

Each stage takes (spark, documents, tables folder) and gives the documents that go
on. ``run`` writes every stage's result to the shared folder before the next reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.byte_bpe import encode_and_decode, load_ranks
from roadcast.llm.decontamination import find_passages
from roadcast.llm.language import UNKNOWN, fit_language_model, language
from roadcast.llm.personal_data import find_personal_data, masked
from roadcast.llm.simhash import one_per_group
from roadcast.llm.tables import read_table
from roadcast.session import materialize, work_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has letters; their predicted language fills a missing one."""
    found = docs.withColumn("_found", language(F.col("text"), fit_language_model(docs)))
    kept = found.where(F.col("_found.lang") != UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: fingerprints over four words, up to four bits apart."""
    return one_per_group(docs, distance=4, shingle=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"), into="_passages")
    return found.where("_passages.n_hit = 0").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    found = find_personal_data(docs)
    text = masked(F.col("text"), F.concat("base", "learned"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, checked by decoding them again."""
    ranks = load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = docs.select("doc_id", "lang", "source", "text", encode_and_decode(F.col("text"), ranks).alias("_both"))
    same = F.col("_both.decoded") == F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return encoded.select("doc_id", "lang", "source", "_both.ids", F.size("_both.ids").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), work_path(spark, "corpus"))
    return docs
