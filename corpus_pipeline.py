"""Corpus pipeline: from raw documents to a clean, mixed training set.

Each stage reads what the one before it has written, and returns the columns of
documents; the last adds how often to use each document.  Other columns that the
documents have are carried along, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm import jobs, mixing, neardup, overlap, pii, toxicity
from tapewatch.llm.tables import stored


#: Columns that the stages read.
DOCUMENT_COLUMNS = "doc_id", "text", "lang", "source", "n_chars"


def _stage(work: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that other columns of docs pass through under plain names, so that none clashes with one it adds.

    It also lets the session send texts to Python in batches of a few megabytes:
    all stages together then fit into the memory of a small executor.  A column
    with the name of one that the stage returns is replaced.
    """
    @wraps(work)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
        plain = {c: f"other_column_{i}" for i, c in enumerate(docs.columns) if c not in DOCUMENT_COLUMNS}
        out = work(spark, docs.toDF(*[plain.get(c, c) for c in docs.columns]), data_dir)
        named = {p: c for c, p in plain.items() if c not in out.columns}
        return out.drop(*[p for p in plain.values() if p not in named]).withColumnsRenamed(named)

    return run


@_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    model = toxicity.fit_toxicity(docs, jobs.table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


@_stage
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8 or more.

    Documents without doc_id cannot be told apart and stay, as do different texts
    with one doc_id; of rows that repeat both doc_id and text one stays.
    """
    groups = neardup.near_duplicates(docs, words=5, percent=80)
    dropped = groups.where("not kept").select("doc_id", F.col("text_hash").alias("_hash")).distinct()
    known = docs.where("doc_id is not null").withColumn("_hash", F.xxhash64("text"))
    kept = known.join(dropped.hint("merge"), ["doc_id", "_hash"], "left_anti").dropDuplicates(["doc_id", "_hash"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


@_stage
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no ten consecutive words with a benchmark item.

    An item of fewer than ten words removes nothing: its words are common text.
    """
    found = overlap.with_matches(docs, jobs.table(spark, data_dir, "benchmark"))
    return found.where("not exists(_matches, m -> m.length >= 10)").select(docs.columns)


@_stage
def mask_identifiers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = pii.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@_stage
def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the rate at which they bring each domain to its target share; rate 0 leaves one out."""
    return mixing.mixing_rates(docs, jobs.labelled_domains(spark, docs, data_dir), jobs.DOMAIN_TARGETS).where("rate > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark", drop_contaminated),
    ("personal-data", mask_identifiers),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
