"""Verbatim overlap with benchmark items, by suffix arrays over the training text.

Each task indexes its share of the documents as a suffix array of words and
looks up every suffix of the benchmark items by binary search.  A suffix of a
document can only match if it begins with words that begin a benchmark suffix,
so the array leaves out all others.  Neighbouring matches join to the longest
verbatim ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.words import ALPHANUMERIC, hashed_words, mix, row_slices

#: Benchmark words that are sent to the executors at a time (8 bytes each).
BLOCK_WORDS = 1 << 21
_LEAD_BITS = 22

MATCHES = "array<struct<item_id:string,start:int,item_start:int,length:int>>"


class BenchmarkIndex:
    """The suffixes of benchmark items that are long enough to be looked up."""

    def __init__(self, items: list[tuple[str | None, bytes]], words: int) -> None:
        self.ids = [item for item, _ in items]
        hashes = [np.frombuffer(x, np.uint64) for _, x in items]
        self.width = words
        sizes = [min(len(h), words) for h in hashes]
        self.lead = min([3, *(n for n in sizes if n)])
        rows, owners, starts, lengths = [], [], [], []
        for i, (h, n) in enumerate(zip(hashes, sizes)):
            for at in range(len(h) - n + 1 if n else 0):
                rows.append(np.pad(h[at: at + n], (0, words - n)))
                owners.append(i)
                starts.append(at)
                lengths.append(n)
        self.suffixes = np.array(rows, np.uint64).reshape(-1, words)
        self.owner, self.start, self.length = (np.array(x, np.int64) for x in (owners, starts, lengths))
        self.leads = np.zeros(1 << _LEAD_BITS, bool)
        self.leads[self._lead(self.suffixes.T)] = True
        self.low = _keys(self.suffixes)
        filled = self.suffixes.copy()
        filled[np.arange(words) >= self.length[:, None]] = np.iinfo(np.uint64).max
        self.high = _keys(filled)

    def _lead(self, columns) -> np.ndarray:
        """Place in the table of leads of the first words."""
        value = np.zeros(len(columns[0]), np.uint64)
        for k in range(self.lead):
            value = value * np.uint64(0x9E3779B97F4A7C15) + columns[k]
        return (mix(value) >> np.uint64(64 - _LEAD_BITS)).astype(np.int64)

    def search(self, first: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest matches as (row, item, start, item start, length), in this order."""
        nothing = tuple(np.zeros(0, np.int64) for _ in range(5))
        span = len(hashes) - self.lead + 1
        if span <= 0 or not len(self.owner):
            return nothing
        begins = np.flatnonzero(self.leads[self._lead([hashes[k: k + span] for k in range(self.lead)])])
        row = np.searchsorted(first, begins, "right") - 1
        inside = begins[:, None] + np.arange(self.width)
        words = np.where(inside < first[row + 1][:, None], hashes[np.minimum(inside, len(hashes) - 1)], np.uint64(0))
        keys = _keys(words)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        low, high = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        count = high - low
        if not count.sum():
            return nothing
        suffix = np.repeat(np.arange(len(count)), count)
        at = np.arange(len(suffix)) - np.repeat(np.cumsum(count) - count, count) + low[suffix]
        place = order[at]
        row, start = row[place], begins[place] - first[row[place]]
        item, item_start, length = self.owner[suffix], self.start[suffix], self.length[suffix]
        by = np.lexsort((start, start - item_start, item, row))
        row, start, item, item_start, length = (x[by] for x in (row, start, item, item_start, length))
        follows = np.zeros(len(row), bool)
        follows[1:] = (row[1:] == row[:-1]) & (item[1:] == item[:-1]) & (start[1:] == start[:-1] + 1) \
            & (item_start[1:] == item_start[:-1] + 1)
        heads = np.flatnonzero(~follows)
        steps = np.diff(np.append(heads, len(row))) - 1
        return row[heads], item[heads], start[heads], item_start[heads], length[heads] + steps


def _keys(words: np.ndarray) -> np.ndarray:
    """Rows of words as byte strings that sort like the rows."""
    return np.ascontiguousarray(words.astype(">u8")).view(f"S{8 * words.shape[1]}").reshape(-1)


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, hashes = hashed_words(batch["text"], ALPHANUMERIC)
        yield pa.record_batch([batch["item_id"],
                               pa.array([hashes[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                              names=["item_id", "words"])


def _matches(index, keep: list[str]) -> callable:
    """The kept columns of each document, its number of words and its longest matches."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = index.value
        names = pa.array(bench.ids, pa.string())
        for batch in batches:
            for lo, hi in row_slices(batch["text"]):
                first, hashes = hashed_words(batch["text"][lo:hi], ALPHANUMERIC)
                row, item, start, item_start, length = bench.search(first, hashes)
                ends = np.searchsorted(row, np.arange(hi - lo + 1)).astype(np.int32)
                matches = pa.StructArray.from_arrays(
                    [names.take(pa.array(item)), *(pa.array(x, pa.int32()) for x in (start, item_start, length))],
                    names=["item_id", "start", "item_start", "length"])
                rest = [batch[c][lo:hi] for c in keep]
                yield pa.record_batch([*rest, pa.array(np.diff(first), pa.int64()), pa.ListArray.from_arrays(ends, matches)],
                                      names=[*keep, "_words", "_matches"])
    return work


def with_matches(documents: DataFrame, benchmark: DataFrame, words: int = 10, keep: list[str] | None = None) -> DataFrame:
    """Columns of documents (all, or those of ``keep``), _words and _matches of every document row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased; _words is their number.  _matches holds the longest verbatim
    matches of at least ``words`` words: item_id, first word in the document,
    first word in the item and number of words.  A shorter item matches only as
    a whole; an item or document without words (or with a null text) matches
    nothing, and a null item_id counts as an empty one.  The benchmark goes to
    the executors in blocks of bounded size, one pass over the documents for each.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct() \
        .mapInArrow(_item_words, "item_id string, words binary").where("length(words) > 0")
    total = items.agg(F.sum(F.length("words"))).first()[0] or 0
    blocks = total // (8 * BLOCK_WORDS) + 1
    keep = documents.columns if keep is None else keep
    row = [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash")] if blocks > 1 else []
    texts = documents.select("*", *row)
    keep = keep + ["_id", "_hash"] * (blocks > 1)
    out = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(BenchmarkIndex(sorted(map(tuple, part)), words))
        kept = keep if out is None else ["_id", "_hash"]
        schema = texts.select(*[F.col(f"`{c}`") for c in kept], F.lit(0).cast("long").alias("_words"),
                              F.array().cast(MATCHES).alias("_matches")).schema
        found = texts.mapInArrow(_matches(index, kept), schema)
        if out is None:
            out = found
            continue
        more = found.where("size(_matches) > 0").dropDuplicates(["_id", "_hash"]) \
            .select(F.col("_id").alias("_id2"), F.col("_hash").alias("_hash2"), F.col("_matches").alias("_more"))
        out = out.join(more, F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_hash") == F.col("_hash2")), "left") \
            .withColumn("_matches", F.concat("_matches", F.coalesce("_more", F.array().cast(MATCHES)))) \
            .drop("_id2", "_hash2", "_more")
    return out.drop("_id", "_hash")


_HIT_WORDS = """aggregate(array_sort(transform(_matches, m -> struct(m.start as a, m.start + m.length as b))),
    named_struct('hit', 0L, 'upto', 0),
    (s, m) -> named_struct('hit', s.hit + greatest(0, m.b - greatest(m.a, s.upto)), 'upto', greatest(s.upto, m.b)),
    s -> s.hit)"""


def contamination(documents: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """How much of each document row lies inside verbatim matches, and with which items.

    Returns doc_id, n_words, n_hit (words inside a match), n_items, items_sha256
    (of the item_ids, sorted as strings and joined by commas) and contaminated.
    """
    items = F.array_sort(F.array_distinct(F.col("_matches.item_id")))
    found = with_matches(documents.select("doc_id", "text"), benchmark, words, ["doc_id"])
    return found.withColumnRenamed("_words", "n_words").withColumn("items", items).withColumn("n_hit", F.expr(_HIT_WORDS)) \
        .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
