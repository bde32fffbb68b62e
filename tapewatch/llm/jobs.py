"""Corpus jobs: functions of (spark, data_dir) that apply the operators to whole tables.

A data folder holds documents, labels, benchmark, embeddings and pages as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm import (centroids, digests, fluency, language, mixing, nearest, neardup, overlap, pages, pii, resampling,
                           tokens, toxicity)
from tapewatch.llm.tables import remainder, stored
from tapewatch.session import run_folder

#: Shares of tokens in the training mix: good documents by language, and what is labelled as poor.
DOMAIN_TARGETS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.13, "poor": 0.03}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def labelled_domains(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, domain) of labelled documents: the language of good ones, else ``poor``."""
    languages = documents.select("doc_id", "lang").where(F.col("lang").isin(list(DOMAIN_TARGETS)))
    return table(spark, data_dir, "labels").join(languages, "doc_id") \
        .select("doc_id", F.when(F.col("quality") > 0, F.col("lang")).otherwise("poor").alias("domain"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    return pii.personal_data_report(table(spark, data_dir, "documents"))


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that languages and poor text reach their target shares."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    rates = mixing.mixing_rates(documents, labelled_domains(spark, documents, data_dir), DOMAIN_TARGETS)
    return rates.select("doc_id", "tokens", "domains", "rate")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    documents, held_out = table(spark, data_dir, "documents").select("doc_id", "text"), remainder("doc_id", 5) == 0
    model = toxicity.fit_toxicity(documents, table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    documents, held_out = table(spark, data_dir, "documents"), remainder("doc_id", 3) == 1
    model = language.fit_languages(documents, documents.select("doc_id", "lang").where(~held_out))
    return language.document_languages(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def byte_level_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return tokens.token_counts(table(spark, data_dir, "documents"), byte_level_vocabulary())


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is, by models of nine tenths of them."""
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 10 = 0"
    return fluency.document_fluency(table(spark, data_dir, "documents"), held_out, byte_level_vocabulary())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    embeddings = table(spark, data_dir, "embeddings")
    return nearest.nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"), 20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_main_text(table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return neardup.near_duplicates(table(spark, data_dir, "documents"), words=3, percent=85)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat ten or more consecutive words of a benchmark item."""
    return overlap.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text, through a digest index that takes in two deliveries.

    The newer half of the documents comes first, so that of equal texts the
    greatest doc_id stays.
    """
    found = stored(digests.text_digests(table(spark, data_dir, "documents")), "text-digests")
    location = run_folder(spark, "digest-index")
    index = location.rpartition("/")[2].replace("-", "_")
    digests.create_index(spark, index, location)
    middle = found.agg(F.percentile_approx("doc_id", 0.5)).first()[0] or 0
    newer = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    for delivery in (newer, ~newer):
        digests.append_new(found.where(delivery), index)
    return digests.exact_duplicates(found, stored(digests.kept_texts(found, index), "kept-texts"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words look like those of the benchmark."""
    return resampling.importance_sample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the embeddings, with their inertia."""
    return centroids.cluster_vectors(table(spark, data_dir, "embeddings"))
