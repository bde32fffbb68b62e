"""Importance resampling: draw the documents whose words look most like a target's.

Features are runs of consecutive words, hashed into a fixed number of buckets.
A bucket's gain is the log ratio of its share in the target and in the corpus;
a document's weight is the sum of the gains of its features.  Gumbel noise from
a hash of the doc_id turns "the highest scores" into a draw without replacement
in proportion to these weights, which any later run repeats exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.llm.tables import stored

#: Lower-cases A-Z and turns all other ASCII characters but digits and letters into blanks.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

#: Bytes of text split into words at a time.
PIECE_BYTES = 1 << 20


def feature_hashes(text: bytes, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """(words, crc32 of the features) of a text, piece by piece; a feature is 1 to ``longest`` words joined by blanks.

    The hash of a run of words is the seed from which the next word extends it.
    """
    lo, before = 0, []
    while lo < len(text):
        hi = lo + PIECE_BYTES
        if hi < len(text):
            # Cut after a separator; without one the word goes on and so does the piece.
            hi = next((i for i in range(hi, len(text)) if WORD_BYTES[text[i]] == 32), len(text))
        words = text[lo:hi].translate(WORD_BYTES).split()
        lo = hi
        # Runs that end in this piece may begin in the last words of the one before.
        joined, new = before + words, len(words)
        ends = [b" " + w for w in joined] if longest > 1 else []
        seeds = list(map(crc32, joined))
        found = seeds[len(before):]
        for n in range(1, longest):
            seeds = list(map(crc32, ends[n:], seeds))
            found += seeds[max(0, len(before) - n):]
        before = joined[-(longest - 1):] if longest > 1 else []
        yield new, np.array(found, np.uint32)


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    """UTF-8 of the texts of a batch; nulls are empty."""
    return (x.as_py() or b"" for x in batch["text"].cast(pa.binary()))


def bucket_counts(documents: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Every task sums its own counts, so at most ``buckets`` rows of each are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in _texts(batch):
                for _, hashes in feature_hashes(text, longest):
                    total.update((hashes % buckets).tolist())
        yield pa.record_batch({"bucket": pa.array(total.keys(), pa.int64()), "n": pa.array(total.values(), pa.int64())})

    found = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(buckets, np.int64)
    for bucket, n in found:
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over its share in the corpus, rounded down.

    Every bucket counts as seen once more than it was.
    """
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float((t + 1) * (all_corpus + buckets)) / float((s + 1) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def document_weights(documents: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch):
                words = features = weight = 0
                for new, hashes in feature_hashes(text, longest):
                    words, features = words + new, features + len(hashes)
                    weight += int(gains[hashes % len(gains)].sum())
                rows.append((words, features, weight))
            columns = zip(*rows) if rows else [[], [], []]
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)],
                                  ["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def importance_sample(documents: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024,
                      longest: int = 1, buckets: int = 10_000, least_words: int = 20) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words by likeness to ``target``.

    Returns doc_id, n_features, weight, score and rank of every document; rank
    is 1 for the highest score and null for what was not drawn.  Ties go to the
    smaller doc_id.  A null text has no words; a null doc_id has one noise value
    for all such rows and comes last among ties.  Without a target every gain is
    what the corpus alone gives.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = document_weights(documents, gains, longest) \
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = stored(scored, "resampling-scores")
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = ranks(scored.where(eligible), [F.desc("score"), F.asc_nulls_last("doc_id"), F.desc("n_features")])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def ranks(rows: DataFrame, order: list) -> DataFrame:
    """rows with their place (1, 2, 3 ...) in ``order``, as column rank.

    Rows are sorted over all tasks by ranges.  Each keeps its place within its
    range, and the sizes of the ranges before, one number for each, are added.
    """
    # In a sorted partition these ids are the partition's number times 2**33, plus 0, 1, 2 ...
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = stored(placed, "ranks").withColumn("_range", F.shiftright("_at", 33))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(sizes), "_range").withColumn("rank", place).drop("_range", "_before", "_at")
