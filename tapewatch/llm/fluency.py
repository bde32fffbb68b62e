"""How likely each document is: by word counts of the corpus, and by a self-attention model.

Documents are dealt into blocks of bounded size.  Each block sends its distinct
words once to be counted over the corpus and gets their counts back, so what is
shuffled grows with the vocabulary of the blocks, not with the words of the
documents.  The self-attention model learns from every training document: in
each round all tasks go on from the same weights over their share of the texts,
and the mean of what they reach starts the next round.  A block then scores its
documents by both models.
"""

from __future__ import annotations

import copy
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapewatch.llm.attention import AttentionModel
from tapewatch.llm.tables import stored
from tapewatch.llm.words import BLANK_SEPARATED, hashed_words, located_words, row_slices, string_buffers

#: Bytes of text in a block, and words whose ids a worker keeps.
BLOCK_BYTES, KEPT_WORDS = 12 << 20, 1_000_000
#: Rounds in which the attention model sees all training documents once, its first learning rate, and the tokens
#: it learns from at least: a smaller corpus is learned repeatedly, up to MOST_PASSES times.
ROUNDS, RATE, LEAST_TOKENS, MOST_PASSES = 8, 0.03, 4_000_000, 8
#: Words given to the tokenizer at a time, as its results are much larger than their ids.
ENCODED_WORDS = 1 << 12
#: Stands for the end of a document among word hashes.
END = np.uint64(1)


class WordPieces:
    """Subword ids of words, each encoded with a leading space in lower case, by a tokenizers file."""

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.size = self.tokenizer.get_vocab_size()
        self.end = self.size  # an id of its own
        self._forget()

    def _forget(self) -> None:
        """Known words by ascending hash, and where and how many their ids are."""
        self.known, self.ids = np.array([END]), np.array([self.end], np.int32)
        self.begin, self.count = np.array([0]), np.array([1])

    def stream(self, data: np.ndarray, words: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """(first, ids): subword ids of each text's words and one end; text i has ids[first[i]:first[i + 1]].

        words is what ``located_words`` finds in data.
        """
        if len(self.known) > KEPT_WORDS:
            self._forget()
        first, hashes, begin, end = words
        hashes = np.insert(hashes, first[1:], END)
        places = np.insert(np.arange(len(begin)), first[1:], 0)
        distinct, where, back = np.unique(hashes, return_index=True, return_inverse=True)
        rows = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(self.known[np.minimum(rows, len(self.known) - 1)] != distinct)
        if len(new):
            spans = places[where[new]]
            raw = data.tobytes()
            texts = [" " + raw[a:b].lower().decode("utf-8", "replace")
                     for a, b in zip(begin[spans].tolist(), end[spans].tolist())]
            found = [e.ids or [0] for i in range(0, len(texts), ENCODED_WORDS)
                     for e in self.tokenizer.encode_batch_fast(texts[i: i + ENCODED_WORDS], add_special_tokens=False)]
            sizes = np.array([len(x) for x in found])
            self.begin = np.insert(self.begin, rows[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.count = np.insert(self.count, rows[new], sizes)
            self.known = np.insert(self.known, rows[new], distinct[new])
            self.ids = np.append(self.ids, np.concatenate(found).astype(np.int32))
            rows = np.searchsorted(self.known, distinct)
        rows = rows[back]
        sizes = self.count[rows]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.begin[rows] - total[:-1], sizes)]
        return total[first + np.arange(len(first))], ids


_pieces: dict[int, WordPieces] = {}


def _shared_pieces(key: int, vocabulary) -> WordPieces:
    """The current job's, one in each Python worker; workers outlive jobs, so an older one goes."""
    if key not in _pieces:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        _pieces.clear()
        _pieces[key] = WordPieces(vocabulary.value)
    return _pieces[key]


def _streams(batches: Iterator[pa.RecordBatch], pieces: WordPieces) -> Iterator[np.ndarray]:
    """Subword ids of the texts, in streams of bounded size."""
    for batch in batches:
        for lo, hi in row_slices(batch["text"], 1 << 20):
            at, data = string_buffers(batch["text"][lo:hi])
            yield pieces.stream(data, located_words(at, data, BLANK_SEPARATED))[1]


def fit_attention(documents: DataFrame, vocabulary, key: int) -> AttentionModel:
    """A model trained on all documents (doc_id, text); vocabulary is a broadcast tokenizers file known by key."""
    spark = documents.sparkSession
    pieces = WordPieces(vocabulary.value)
    size, end = pieces.size + 1, pieces.end

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for ids in _streams(batches, _shared_pieces(key, vocabulary)):
            total += np.bincount(ids, minlength=size)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    counts = np.zeros(size)
    for id_, n in documents.select("text").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[id_] = n
    model = AttentionModel(counts, end)
    if not counts.any():
        return model
    passes = int(min(MOST_PASSES, max(1, LEAST_TOKENS // counts.sum())))
    share = F.pmod(F.xxhash64(F.lit(23), "doc_id"), F.lit(ROUNDS))
    for turn in range(ROUNDS):
        shared, rate = spark.sparkContext.broadcast(model), RATE * (1 - turn / ROUNDS)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """What the task's texts make of the weights, times the number of their tokens."""
            mine, tokens = copy.copy(shared.value), 0
            mine.state = mine.state.copy()
            for ids in _streams(batches, _shared_pieces(key, vocabulary)):
                for _ in range(passes):
                    mine.learn(ids, rate)
                tokens += len(ids)
            if tokens:
                yield pa.record_batch([pa.array([float(tokens)]), pa.array([tokens * float(mine.steps)]),
                                       pa.array([(mine.state * np.float32(tokens)).tobytes()])], names=["tokens", "steps", "state"])

        reached = documents.where(share == turn).select("text") \
            .mapInArrow(learn, "tokens double, steps double, state binary").rdd \
            .map(lambda r: (r[0], r[1], np.frombuffer(r[2], np.float32)))
        tokens, steps, state = reached.treeAggregate((0.0, 0.0, np.float32(0)), _added, _added)
        if tokens:
            model.steps, model.state = steps / tokens, (state / np.float32(tokens)).reshape(model.state.shape)
        shared.unpersist()
    return model


def _added(a: tuple, b: tuple) -> tuple:
    return tuple(x + y for x, y in zip(a, b))


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number runs of rows with a bounded amount of text; the numbers are fixed once written."""
    import uuid

    block, size = uuid.uuid4().int >> 65, 0
    for batch in batches:
        for lo, hi in row_slices(batch["text"], 1 << 20):
            part = batch.slice(lo, hi - lo)
            if size > BLOCK_BYTES:
                block, size = uuid.uuid4().int >> 65, 0
            size += part["text"].nbytes
            yield part.append_column("block", pa.array(np.full(hi - lo, block)))


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, block, n): each block's words and how often its training documents hold them."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(parts):
        words, back = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
        return words, np.bincount(back, np.concatenate([n for _, n in parts]), len(words)).astype(np.int64)

    def flush(block: int) -> pa.RecordBatch:
        words, counts = merged(held.pop(block))
        return pa.record_batch([pa.array(words.view(np.int64)), pa.array(np.full(len(words), block)), pa.array(counts)],
                               names=["word", "block", "n"])

    for batch in batches:
        blocks, learn = batch["block"].to_numpy(), batch["learn"].to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for a, b in zip(edges, edges[1:]):
            block = int(blocks[a])
            for other in [x for x in held if x != block]:
                yield flush(other)
            for lo, hi in row_slices(batch["text"][a:b]):
                first, hashes = hashed_words(batch["text"][a + lo: a + hi], BLANK_SEPARATED)
                used = learn[a + lo: a + hi]
                words = np.append(hashes, END)
                counted = np.append(np.repeat(used, np.diff(first)), used.sum()).astype(np.float64)
                held.setdefault(block, []).append(merged([(words, counted)]))
                if len(held[block]) > 8:
                    held[block] = [merged(held[block])]
    for block in list(held):
        yield flush(block)


def _scores(model, vocabulary, key: int):
    def work(texts: pa.Table, counts: pa.Table) -> pa.Table:
        """A row for each document, and one without tokens that holds the block's share of corpus totals."""
        words = counts["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        words, count = words[order], counts["c"].to_numpy()[order]
        own = counts["first"].to_numpy()
        rows = [pa.table({"doc_id": pa.nulls(1, texts["doc_id"].type), "held_out": [False], "n_tokens": pa.array([None], pa.int64()),
                          "n_known": [int(((counts["c"].to_numpy() > 0) & own).sum())],
                          "train_tokens": [int(counts["c"].to_numpy()[own].sum())], "base": [0.0], "score": [0.0]})]
        pieces = _shared_pieces(key, vocabulary)
        column = texts["text"].combine_chunks()
        last = len(words) - 1
        for lo, hi in row_slices(column, 1 << 20):
            at, data = string_buffers(column[lo:hi])
            located = located_words(at, data, BLANK_SEPARATED)
            first, hashes = located[:2]
            hashes = np.insert(hashes, first[1:], END)
            first = first + np.arange(len(first))
            distinct, back = np.unique(hashes, return_inverse=True)
            c = count[np.minimum(np.searchsorted(words, distinct), last)][back]
            total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
            starts, ids = pieces.stream(data, located)
            scores = np.concatenate([[0.0], np.cumsum(model.value.token_scores(ids))])[starts]
            rows.append(pa.table({"doc_id": texts["doc_id"].combine_chunks()[lo:hi], "held_out": texts["held_out"].combine_chunks()[lo:hi],
                                  "n_tokens": np.diff(first), "n_known": total(c > 0), "train_tokens": np.zeros(hi - lo, np.int64),
                                  "base": total(np.log10(c + 0.1)), "score": np.diff(scores)}))
        return pa.concat_tables(rows)
    return work


def document_fluency(documents: DataFrame, held_out: str, vocabulary: str) -> DataFrame:
    """log10 probability of every document under both models, learned from those that are not held out.

    held_out is a condition on doc_id; a null doc_id is neither held out nor
    learned from.  vocabulary is the path of a tokenizers file.  A null or blank
    text is only its end.  Returns doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score (by add-0.1 word counts) and score (by attention).
    """
    spark = documents.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        raw = file.read()
    texts = documents.select("doc_id", "text", F.expr(f"coalesce({held_out}, false)").alias("held_out"),
                             F.expr(f"coalesce(not ({held_out}), false)").alias("learn"))
    shared = spark.sparkContext.broadcast(raw)
    kind = texts.schema["doc_id"].dataType.simpleString()
    dealt = stored(texts.mapInArrow(_deal, f"doc_id {kind}, text string, held_out boolean, learn boolean, block long"), "text-blocks")
    model = spark.sparkContext.broadcast(fit_attention(dealt.where("learn").select("doc_id", "text"), shared, id(shared)))
    seen = dealt.select("text", "learn", "block").mapInArrow(_vocabulary, "word long, block long, n long")
    counts = seen.groupBy("word").agg(F.sum("n").alias("c"), F.collect_set("block").alias("blocks")) \
        .select("word", "c", F.posexplode("blocks").alias("place", "block")).selectExpr("word", "block", "c", "place = 0 as first")
    result = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base double, score double"
    scored = stored(dealt.drop("learn").groupBy("block").cogroup(counts.groupBy("block"))
                    .applyInArrow(_scores(model, shared, id(shared)), result), "document-scores")
    size = scored.where("n_tokens is null").agg(F.sum("train_tokens"), F.sum("n_known")).first()
    total, distinct = size[0] or 0, size[1] or 0
    return scored.where("n_tokens is not null").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(total + 0.1 * (distinct + 1)))).alias("base_score"), "score")
