"""Document rates that mix soft domains to target shares of tokens.

A classifier learned from a labelled table gives each document a probability
for every domain, so a document of two languages counts for both.  Nonnegative
rates are then fitted by projected gradient steps to a least-squares goal: the
expected tokens of each domain, over all documents at their rates, should have
their target share.  A step needs only the domains' totals, which Spark sums
up; a rate follows from the document's own probabilities and the totals of the
steps so far, so no table of rates is kept between steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.linear import fit_softmax, predict
from tapewatch.llm.tables import labelled_texts, stored
from tapewatch.llm.words import BLANK_SEPARATED, hashed_words, row_slices, string_buffers

#: Labelled documents of each domain that are sampled to learn from.
TRAINING_ROWS = 400
FEATURES = 2048
#: Most gradient steps, and the largest deviation from a target share at which they end.
STEPS, TOLERANCE = 60, 1e-3


def byte_pairs(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs in each text; zeros for an empty one."""
    at, data = string_buffers(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(at))
    pair = (data[:-1].astype(np.int64) * 257 + data[1:]) * 0x9E3B % 65521 % FEATURES
    inside = rows[:-1] == rows[1:]
    counts = np.bincount((rows[:-1] * FEATURES + pair)[inside], minlength=len(texts) * FEATURES).reshape(-1, FEATURES)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))


class DomainModel:
    """Domain probabilities of texts."""

    def __init__(self, documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> None:
        """labels: doc_id and domain."""
        sample = [x for x in labelled_texts(documents, labels.selectExpr("doc_id", "domain as label"), rows) if x[0]]
        self.domains = sorted({domain for _, domain in sample})
        if self.domains:
            features = np.vstack([byte_pairs(pa.array([text], pa.string())) for text, _ in sample])
            self.weights = fit_softmax(features, np.array([self.domains.index(d) for _, d in sample]),
                                       len(self.domains), penalty=1e-5)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return predict(self.weights, byte_pairs(texts))


def _described(model) -> callable:
    """Each batch with its texts' words and domain probabilities."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in row_slices(batch["text"], 1 << 20):
                for a in range(lo, hi, 512):
                    part = batch.slice(a, min(512, hi - a))
                    found = model.value.probabilities(part["text"])
                    words = np.diff(hashed_words(part["text"], BLANK_SEPARATED)[0])
                    ends = np.arange(part.num_rows + 1, dtype=np.int32) * found.shape[1]
                    yield part.append_column("tokens", pa.array(words, pa.int64())) \
                        .append_column("domains", pa.ListArray.from_arrays(ends, found.reshape(-1)))
    return work


def _rate(history: list[list[float]], pull: float):
    """The rate that the projected steps of ``history`` give a document; they start from 1."""
    rate = F.lit(1.0)
    if not history:
        return rate
    steps = F.array(*[F.array(*map(F.lit, step)) for step in history])
    slope = lambda step: F.aggregate(F.zip_with("domains", step, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(steps, rate, lambda r, step: F.greatest(F.lit(0.0), r - (slope(step) + pull * (r - 1)) / (1 + pull)))


def mixing_rates(documents: DataFrame, labels: DataFrame, targets: dict[str, float], pull: float = 1e-3) -> DataFrame:
    """All columns of documents, with tokens, domains (probabilities by domain name, ascending) and rate.

    rate says how often to use a document for each time that an average one was
    used before; 0 leaves it out.  targets gives the share of tokens of each
    domain and need not sum to 1; a domain without target gets 0, and a target
    for a domain that no labelled text has raises an error.  pull keeps
    rates near 1 where the targets leave them free.  A null or blank text has no
    tokens and the rate that its probabilities give.  An empty table stays empty.
    """
    model = DomainModel(documents, labels)
    if not model.domains and documents.isEmpty():
        return documents.drop("tokens", "domains", "rate").selectExpr(
            "*", "0L as tokens", "cast(array() as array<double>) as domains", "1D as rate")
    if unknown := set(targets) - set(model.domains):
        raise ValueError(f"no labelled documents for {sorted(unknown)}")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    own = documents.drop("tokens", "domains", "rate")
    schema = own.selectExpr("*", "0L as tokens", "cast(array() as array<double>) as domains").schema
    texts = documents.select("text")
    known = stored(texts.mapInArrow(_described(shared), "text string, tokens long, domains array<double>").drop("text"), "domain-shares")

    wanted = np.array([targets.get(d, 0.0) for d in model.domains], float)
    wanted /= wanted.sum()
    share = lambda k, rate: F.sum(rate * F.col("tokens") * F.col("domains")[k])
    size = known.agg(F.sum("tokens"), *[share(k, F.lit(1.0)) for k in range(len(wanted))]).first()
    history: list[list[float]] = []
    if size[0]:
        # Dividing by a domain's own share makes all domains approach their targets at the same pace.
        scale = np.maximum(np.array(size[1:], float) / size[0], 1e-6)
        now = np.array(size[1:], float) / size[0]
        while len(history) < STEPS and np.abs(now - wanted).max() > TOLERANCE:
            history.append(((now - wanted) / scale).tolist())
            rate = _rate(history, pull)
            now = np.array(known.withColumn("rate", rate).agg(*[share(k, F.col("rate")) for k in range(len(wanted))]).first(),
                           float) / size[0]
    return own.mapInArrow(_described(shared), schema).withColumn("rate", _rate(history, pull))
